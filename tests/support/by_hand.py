"""Reference implementations of the jobs' computations in pandas, for small tables."""

import numpy as np
import pandas as pd

from cohortcast.schemas import LABEL, ROW_KEY, Subject


def read_distinct_pupils(tables_dir: str, subject: Subject) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{subject.table}.parquet").drop_duplicates(
        list(ROW_KEY)
    )


def filter_labelled_history(pupils: pd.DataFrame) -> pd.DataFrame:
    return pupils[(pupils.annee < pupils.annee_prediction) & pupils[LABEL].notna()]


def build_design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, flags: list[str], measures: list[str]
) -> np.ndarray:
    """Stack an intercept column, the flags, and the measures scaled by their training median and range."""
    train_measures = train_df[measures].astype(float)
    scaled = (df[measures] - train_measures.quantile(0.5)) / (
        train_measures.max() - train_measures.min()
    ).replace(0, 1)
    return np.column_stack([np.ones(len(df)), df[flags], scaled.fillna(0)])


def probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ coefficients))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit L2-regularised logistic regression by iteratively reweighted least squares. The optimum is unique."""
    penalty = np.r_[0.0, np.full(features.shape[1] - 1, 1 / c)]
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        p = probabilities(features, coefficients)
        gradient = features.T @ (weights * (p - labels)) + penalty * coefficients
        if np.abs(gradient).max() < 1e-10:
            return coefficients
        coefficients -= np.linalg.solve(
            (features.T * weights * p * (1 - p)) @ features + np.diag(penalty), gradient
        )
    raise ArithmeticError("The optimum was not reached")


def logistic_objective(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> float:
    p = probabilities(features, coefficients)
    return (
        -weights @ np.log(np.where(labels == 1, p, 1 - p))
        + coefficients[1:] @ coefficients[1:] / 2
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def matthews_corrcoef(tn: int, fp: int, fn: int, tp: int) -> float:
    counts = [tn, fp, fn, tp]
    return np.corrcoef(
        np.repeat([0, 0, 1, 1], counts), np.repeat([0, 1, 0, 1], counts)
    )[0, 1]
