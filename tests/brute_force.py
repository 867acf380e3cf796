"""Brute-force reference implementations of the library's Spark computations."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd


def without_case_or_accents(text: str) -> str:
    """Lowercase the text, apply NFD normalization and strip combining marks."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance between two strings, capped at ``max_distance + 1``."""
    if abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    first_mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return abs(len(a) - len(b))
    if max_distance == 0:
        return 1
    a, b = a[first_mismatch:], b[first_mismatch:]
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(edit_distance(x, y, max_distance - 1) for x, y in suffix_pairs)


def lowest_reachable(edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots: dict = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    """Return the mean per-class F1 score, weighted by support."""
    score = 0.0
    for label, support in actual.value_counts().items():
        true_positives = ((actual == label) & (predicted == label)).sum()
        score += support * 2 * true_positives / (support + (predicted == label).sum())
    return score / len(actual)


def exact_logistic(train: pd.DataFrame, test: pd.DataFrame, c: float = 1.0):
    """Fit L2-regularized logistic regression on ``train`` to its optimum with Newton's method.

    Returns the win probabilities for ``test`` and the fitted coefficients.
    """
    numeric = train.select_dtypes("number")
    std = numeric.std(ddof=0).where(numeric.nunique() > 1, np.inf)

    def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
        features = (df[numeric.columns] - numeric.mean()) / std
        for party in sorted(set(train["party_label"])):
            features[f"party_label={party}"] = (df["party_label"] == party).astype(
                float
            )
        return features.assign(**{"(intercept)": 1.0})

    x = build_design_matrix(train).to_numpy()
    y = (train["winning_party"] == "Won").to_numpy(float)
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = c * x.T @ (p - y) + penalty @ weights
        weights -= np.linalg.solve(c * (x.T * (p * (1 - p))) @ x + penalty, gradient)
    probabilities = 1 / (1 + np.exp(-build_design_matrix(test).to_numpy() @ weights))
    return probabilities, dict(zip(build_design_matrix(train).columns, weights))
