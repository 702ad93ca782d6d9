"""Training, tuning, scoring and explaining price models."""
