"""Brute-force reference implementations of the models, run on full tables in memory."""

import hashlib

import numpy as np
import pandas as pd

from fieldclock.plans import cleaning_sql
from tests.support import run_sql

SLICKLINE = "Slickline"
WATER = "Production Water-Bbl"
EQUIPMENT_REGION_MONTH = ["business_equipment_id", "region", "job_month"]
FEATURES = {
    SLICKLINE: (["amount"], EQUIPMENT_REGION_MONTH),
    WATER: (["volume"], ["business_equipment_id"]),
}


def with_split(df: pd.DataFrame, test_hash_threshold: str = "4") -> pd.DataFrame:
    def hash_job_ids(salt: str) -> pd.Series:
        return df.job_id.map(
            lambda job_id: hashlib.md5(f"{salt}:{job_id}".encode()).hexdigest()
        )

    folds = hash_job_ids("fold").map(lambda digest: int(digest[:8], 16) % 5)
    return (
        df.assign(is_test=hash_job_ids("42") < test_hash_threshold, fold=folds)
        .set_index("job_id")
        .sort_index()
    )


def cleaned(data_dir: str, width: int = 3) -> pd.DataFrame:
    sql = f"""
        WITH {cleaning_sql.CLEANED_JOBS.replace("<= 3", f"<= {width}")}
        FROM cleaned_jobs JOIN (SELECT job_id, contractor_id, site_id, created_date FROM jobs) USING (job_id)"""
    return with_split(run_sql(sql, data_dir).to_pandas())


def logged(data_dir: str) -> pd.DataFrame:
    return with_split(
        run_sql(cleaning_sql.CLEAN_LOGGED_TIME, data_dir).to_pandas(), "33333333"
    )


def scaled_features(
    df: pd.DataFrame, numeric, categorical, scale_on=None
) -> pd.DataFrame:
    features = pd.get_dummies(
        df[[*numeric, *categorical]], columns=list(categorical)
    ).astype(float)
    fit_features = features[~df.is_test if scale_on is None else scale_on]
    return (features - fit_features.mean()) / fit_features.std(ddof=0).where(
        fit_features.nunique() > 1, 1.0
    )


def fit_linear(
    features: pd.DataFrame,
    label: pd.Series,
    train_mask: pd.Series,
    penalty: float = 0.0,
):
    """Fit a linear model on the ``train_mask`` rows and return its coefficients and predictions for all rows."""
    centred = features - features[train_mask].mean()
    x = centred[train_mask].to_numpy()
    y = (label - label[train_mask].mean())[train_mask].to_numpy()
    coefficients = (
        _proximal_gradient_descent(x, y, penalty)
        if penalty
        else np.linalg.lstsq(x, y, rcond=1e-9)[0]
    )
    return (
        pd.Series(coefficients, features.columns),
        centred @ coefficients + label[train_mask].mean(),
    )


def rmse(actual: pd.Series, predicted: pd.Series, mask: pd.Series) -> float:
    return float(np.sqrt(((actual - predicted)[mask] ** 2).mean()))


def tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: float, min_split: int, min_leaf: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    predictions = np.full(len(y), y.mean())
    best_split = None
    min_error = y.var() * len(y) - 1e-12
    if depth == 0 or len(y) < min_split:
        return predictions
    for feature in x.T:
        for threshold in np.unique(feature)[:-1]:
            masks = feature <= threshold, feature > threshold
            error = sum(y[mask].var() * mask.sum() for mask in masks)
            if error < min_error and min(mask.sum() for mask in masks) >= min_leaf:
                best_split, min_error = masks, error
    for mask in best_split or ():
        predictions[mask] = tree_predictions(
            x[mask], y[mask], depth - 1, min_split, min_leaf
        )
    return predictions


def _proximal_gradient_descent(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit lasso weights by proximal gradient descent. Starting at zero gives duplicate features equal weights."""
    gram, xty = x.T @ x / len(y), x.T @ y / len(y)
    step = 1 / np.linalg.eigvalsh(gram).max()
    weights = np.zeros(x.shape[1])
    while True:
        updated = weights + step * (xty - gram @ weights)
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step * penalty, 0)
        if np.abs(weights - previous).max() < 1e-14:
            return weights
