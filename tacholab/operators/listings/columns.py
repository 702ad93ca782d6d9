"""Column names and column groups for vehicle listings."""

# Maps the required headers of a dealer's CSV file to column names.
HEADER_TO_COLUMN = {
    "Make": "make",
    "Model": "model_name",
    "Year": "model_year",
    "Fuel_Type": "fuel_type",
    "Transmission": "transmission",
    "Engine_Size": "engine_size",
    "Mileage": "mileage",
    "Horsepower": "horsepower",
    "Torque": "torque",
    "Owners": "owners",
    "Accident_History": "accident_history",
    "Service_History": "service_history",
    "Color": "color",
    "Body_Type": "body_type",
    "Drivetrain": "drivetrain",
    "Fuel_Efficiency": "fuel_efficiency",
    "Location": "location_name",
    "Selling_Price": "selling_price",
}

ID = "listing_id"
PRICE = "selling_price"
LOG_PRICE = "log_price"

RAW_COLUMNS = tuple(HEADER_TO_COLUMN.values())
MEASURES = (
    "model_year",
    "engine_size",
    "mileage",
    "horsepower",
    "torque",
    "owners",
    "fuel_efficiency",
)
MEASURES_AND_PRICE = (*MEASURES, PRICE)
NUMERIC_RAW_COLUMNS = (*MEASURES, "accident_history", PRICE)
TEXT_RAW_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in NUMERIC_RAW_COLUMNS
)
DERIVED = ("vehicle_age", "mileage_per_year", "power_per_liter", LOG_PRICE)

# Compute ages from a fixed reference year rather than the system clock so that results are reproducible.
CURRENT_YEAR = 2026
