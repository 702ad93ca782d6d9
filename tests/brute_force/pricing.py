"""Reference implementations of the linear price models, using a dense in-memory matrix."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from tacholab.operators.pricing.split import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from tacholab.sources.tables import table_path
from tests.compare import run_sql_statement


def build_design_matrix(train: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    """Impute, standardize and one-hot encode the inputs in `df` using statistics from `train`."""
    columns = {}
    for name in (name for name in INPUTS if train[name].notna().any()):
        counts = train[name].value_counts()
        fill = (
            train[name].median()
            if name in NUMERIC_INPUTS
            else min(counts.index[counts == counts.max()])
        )
        train_values, values = (
            frame[name].where(frame[name].notna(), fill) for frame in (train, df)
        )
        if name in NUMERIC_INPUTS:
            columns[f"num__{name}"] = (
                (values - train_values.mean()) / train_values.std(ddof=0)
                if len(counts) > 1
                else values - fill
            )
        elif name in CATEGORICAL_INPUTS:
            columns |= {
                f"cat__{name}_{category}": values == category
                for category in sorted(counts.index)
            }
        else:
            columns[f"bin__{name}"] = values
    return pd.DataFrame(columns).astype(float)


class LinearModel:
    """Least squares fitted by SVD or, if `alpha` is set, an elastic net fitted by coordinate descent."""

    def __init__(
        self, train: pd.DataFrame, alpha: float | None = None, l1_ratio: float = 0.5
    ):
        matrix = build_design_matrix(train, train)
        label = train["log_price"]
        x = (matrix - matrix.mean()).to_numpy()
        y = (label - label.mean()).to_numpy()
        self.train = train
        self.weights = (
            np.linalg.pinv(x, rcond=1e-10) @ y
            if alpha is None
            else _descend(x, y, alpha, l1_ratio)
        )
        self.intercept = label.mean() - matrix.mean() @ self.weights

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return build_design_matrix(self.train, df) @ self.weights + self.intercept

    def explain(self, df: pd.DataFrame) -> pd.DataFrame:
        matrix = (
            build_design_matrix(self.train, df)
            .set_index(df["listing_id"])
            .rename_axis(columns="feature")
        )
        columns = {
            "feature_value": matrix.stack(),
            "attribution": ((matrix - matrix.mean()) * self.weights).stack(),
        }
        return (
            pd.DataFrame(columns)
            .reset_index()
            .assign(base_value=self.predict(df).mean())
        )


def model_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of every linear model query, keyed by query name."""
    listings = run_sql_statement("train_test_split", data_dir).to_pandas()
    for query_name, column in (
        ("build_features", "selling_price"),
        ("aged_listings", "age_bucket"),
    ):
        listings = listings.merge(
            run_sql_statement(query_name, data_dir)
            .select(["listing_id", column])
            .to_pandas(),
            how="left",
        )
    train = listings[listings["side"] == "train"]
    test = listings[listings["side"] == "test"]
    model = LinearModel(train)
    scored = test.assign(
        predicted_log_price=model.predict(test),
        error=test["log_price"] - model.predict(test),
    )
    attributions = model.explain(test)
    hashes = test["listing_id"].map(
        lambda key: hashlib.md5(f"{key}:42".encode()).hexdigest()[:8]
    )
    sample = test.assign(draw=hashes).sort_values(["draw", "listing_id"]).head(500)
    requests = _prepare_requests(
        pd.read_parquet(table_path(data_dir, "price_requests"))
    )
    predictions = model.predict(requests)
    frames = {
        "linear_baseline": scored,
        "elastic_net": test.assign(
            predicted_log_price=LinearModel(train, 0.01).predict(test)
        ),
        "cross_validate": _cross_validate(train),
        "evaluate_model": pd.DataFrame([_compute_error_metrics(scored)]),
        "error_by_segment": pd.DataFrame(
            {"grouped_by": name, "category": category} | _compute_error_metrics(segment)
            for name in ("make", "body_type", "fuel_type", "age_bucket")
            for category, segment in scored.groupby(name)
        ),
        "mispriced_listings": _classify_prices(listings, model),
        "predict_price": requests.assign(
            predicted_log_price=predictions, predicted_price=np.exp(predictions)
        ),
        "request_drift": pd.DataFrame(
            _compute_drift(name, train[name], requests[name]) for name in INPUTS
        ),
        "linear_attributions": attributions,
        "attribution_importance": _compute_feature_importance(attributions),
        "sampled_attribution_importance": _compute_feature_importance(
            model.explain(sample)
        ).assign(n_sampled=len(sample)),
        "attribution_spread": _compute_attribution_distribution(attributions),
    }
    return {name: frame.to_dict("records") for name, frame in frames.items()}


def _descend(x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float) -> np.ndarray:
    gram = x.T @ x / len(x)
    xty = x.T @ y / len(x)
    weights = np.zeros(x.shape[1])
    while True:
        previous_weights = weights.copy()
        for j, row in enumerate(gram):
            rho = xty[j] - row @ weights + row[j] * weights[j]
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (row[j] + alpha * (1 - l1_ratio))
            )
        if abs(weights - previous_weights).max() < 1e-13:
            return weights


def _compute_error_metrics(scored: pd.DataFrame) -> dict:
    error = scored["error"]
    label = scored["log_price"]
    mse = (error**2).mean()
    return {
        "n": len(scored),
        "n_test": len(scored),
        "rmse": mse**0.5,
        "mae": error.abs().mean(),
        "bias": error.mean(),
        "r2": 1 - mse / label.var(ddof=0) if label.nunique() > 1 else None,
        "mape": (error.abs() / label.abs().clip(lower=2.0**-52)).mean(),
    }


def _cross_validate(train: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for fold, holdout in train.groupby("fold"):
        fold_train = train.drop(holdout.index)
        rmse = (
            (holdout["log_price"] - LinearModel(fold_train).predict(holdout)) ** 2
        ).mean() ** 0.5
        rows.append(
            {
                "fold": int(fold),
                "n_fit": len(fold_train),
                "n_held": len(holdout),
                "rmse": rmse,
            }
        )
    return pd.DataFrame(rows).assign(cv_rmse=lambda folds: folds["rmse"].mean())


def _classify_prices(listings: pd.DataFrame, model: LinearModel) -> pd.DataFrame:
    model_price = np.exp(model.predict(listings))
    ratio = listings["selling_price"] / model_price
    q1, q3 = np.log(ratio).quantile([0.25, 0.75])
    outlier_masks = [
        np.log(ratio) < q1 - 1.5 * (q3 - q1),
        np.log(ratio) > q3 + 1.5 * (q3 - q1),
    ]
    price_class = np.select(outlier_masks, ["low", "high"], "fair")
    return listings.assign(
        model_price=model_price, price_ratio=ratio, verdict=price_class
    )


def _prepare_requests(requests: pd.DataFrame) -> pd.DataFrame:
    df = requests.drop_duplicates("request_id").replace([np.inf, -np.inf], np.nan)
    age = np.maximum(2026 - df["model_year"], 0)
    return df.assign(
        vehicle_age=age,
        mileage_per_year=df["mileage"] / np.where(age == 0, 0.5, age),
        power_per_liter=(df["horsepower"] / df["engine_size"]).where(
            df["engine_size"] != 0
        ),
    )


def _compute_drift(name: str, train: pd.Series, requests: pd.Series) -> dict:
    reference = train.dropna()
    current = requests.dropna()
    if name in NUMERIC_INPUTS:
        kind = "num"
        is_seen = current.between(reference.min(), reference.max())
        distance = max(
            abs((reference <= x).mean() - (current <= x).mean())
            for x in {*reference, *current}
        )
    else:
        kind = "cat" if name in CATEGORICAL_INPUTS else "bin"
        is_seen = current.isin(reference)
        distance = (
            sum(
                abs((reference == x).mean() - (current == x).mean())
                for x in {*reference, *current}
            )
            / 2
        )
    counts = {
        "n_train": len(reference),
        "n_requests": len(current),
        "n_unseen": (~is_seen).sum(),
    }
    null_counts = {
        "train_missing": train.isna().sum(),
        "request_missing": requests.isna().sum(),
    }
    return (
        {"input_name": name, "kind": kind, "distance": distance} | counts | null_counts
    )


def _compute_feature_importance(attributions: pd.DataFrame) -> pd.DataFrame:
    importances = (
        attributions["attribution"]
        .abs()
        .groupby(attributions["feature"])
        .mean()
        .rename("mean_abs_attribution")
    )
    ranking = importances.reset_index().sort_values(
        ["mean_abs_attribution", "feature"], ascending=[False, True]
    )
    return ranking.assign(mean_attribution=0.0, place=range(1, len(ranking) + 1))


def _compute_attribution_distribution(attributions: pd.DataFrame) -> pd.DataFrame:
    def scale_to_unit_range(values: pd.Series) -> np.ndarray:
        bounds = values.quantile([0.05, 0.95]).to_numpy()
        bounds = (
            bounds
            if bounds[0] < bounds[1]
            else np.array([values.min(), values.max() + 1e-9])
        )
        return np.interp(values, bounds + [0, 1e-9], [0, 1])

    top_attributions = attributions.merge(
        _compute_feature_importance(attributions).head(20)
    )
    return top_attributions.assign(
        scaled_value=top_attributions.groupby("feature")["feature_value"].transform(
            scale_to_unit_range
        )
    )
