"""Tests for fitted models, using an exact solver where available and holdout accuracy otherwise.

One comparison runs at the full default size. The other tree model tests use smaller ensembles
because they check the training and evaluation workflow.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tallyworks.ml.profiles import cluster_districts
from tallyworks.plans import features, models, reports
from tallyworks.plans.catalog import expected_sql
from tallyworks.plans.inputs import Inputs
from tests.brute_force import exact_logistic, weighted_f1
from tests.builders import make_data_folder
from tests.checks import connect_duckdb, collect_sorted_rows

KEY = ["district_code", "party_label"]


def sort_by_key(df: DataFrame) -> pd.DataFrame:
    pdf = df.toPandas()
    return pdf.sort_values(
        [column for column in KEY if column in pdf], ignore_index=True
    )


def build_features_for_years(data_dir: str, *years: int) -> pd.DataFrame:
    """Build features for the target and previous presidential years and two municipal years."""
    election_types = ["Presidentielle"] * 2 + ["Municipales"] * 2
    roles = ", ".join(map(str, zip(range(4), election_types, years)))
    with connect_duckdb(data_dir) as conn:
        return conn.sql(
            f"""WITH roles (role, election_type, election_year) AS (VALUES {roles})
            SELECT * FROM ({expected_sql("role_features")}) ORDER BY district_code, party_label"""
        ).df()


def always_lost_baseline_f1(n_rows: int, n_won: int) -> float:
    actual = pd.Series(["Won"] * n_won + ["Lost"] * (n_rows - n_won))
    return weighted_f1(actual, pd.Series(["Lost"] * n_rows))


def assert_predictions_beat_baseline(pdf: pd.DataFrame) -> None:
    assert pdf["win_probability"].between(0, 1).all()
    assert (
        pdf["predicted"] == np.where(pdf["win_probability"] > 0.5, "Won", "Lost")
    ).all()
    baseline_f1 = always_lost_baseline_f1(
        len(pdf), (pdf["winning_party"] == "Won").sum()
    )
    assert weighted_f1(pdf["winning_party"], pdf["predicted"]) > baseline_f1


@pytest.fixture(scope="module")
def table(medium_data) -> pd.DataFrame:
    return build_features_for_years(medium_data, 2022, 2017, 2014, 2020)


@pytest.fixture(scope="module")
def folds(spark, medium_data) -> pd.Series:
    return sort_by_key(features.stratified_folds(spark, medium_data))["fold"]


def predict_exact_out_of_fold(
    features_pdf: pd.DataFrame, folds: pd.Series, c: float = 1.0
) -> pd.Series:
    predicted = pd.Series("Lost", features_pdf.index)
    for fold in set(folds):
        probabilities, _ = exact_logistic(
            features_pdf[folds != fold], features_pdf[folds == fold], c
        )
        predicted[folds == fold] = np.where(probabilities > 0.5, "Won", "Lost")
    return predicted


def test_calibration_is_monotonic_and_matches_base_rate(spark, medium_data, folds):
    pdf = sort_by_key(models.calibrate_win_probabilities(spark, medium_data))
    labels = (pdf["winning_party"] == "Won").astype(float)
    assert pdf["fold"].tolist() == folds.tolist()
    assert pdf["raw_score"].mean() > labels.mean() + 0.02
    assert pdf["win_probability"].mean() == pytest.approx(labels.mean(), abs=0.01)
    assert ((pdf["win_probability"] - labels) ** 2).mean() < labels.var(ddof=0)
    for _, fold_pdf in pdf.sort_values(["raw_score", "win_probability"]).groupby(
        "fold"
    ):
        assert fold_pdf["win_probability"].is_monotonic_increasing


def test_direct_prediction_handles_single_class(spark, small_data, tmp_path):
    tables = dict(Inputs(spark, small_data).warehouse())
    tables["bords_politiques"] = tables["bords_politiques"].withColumn(
        "label", lit("C")
    )
    predictions_df = models.predict_winner_directly(
        spark, make_data_folder(tmp_path, **tables)
    )
    assert set(
        collect_sorted_rows(predictions_df, "winner_party", "predicted_party")
    ) == {("C", "C")}


def test_district_clusters_are_compact_converged_and_deterministic(spark, medium_data):
    clusters_pdf = sort_by_key(models.district_profile_clusters(spark, medium_data))
    rerun_pdf = sort_by_key(models.district_profile_clusters(spark, medium_data))
    assert clusters_pdf["cluster"].equals(rerun_pdf["cluster"])
    results_pdf = reports.party_results(spark, medium_data).toPandas()
    latest_pdf = results_pdf.query("election_year == 2022 and election_round == 1")
    shares_pdf = latest_pdf.pivot(
        index="district_code", columns="party_label", values="vote_share"
    )
    points = shares_pdf.fillna(0.0).to_numpy()

    def compute_squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(clusters_pdf["cluster"]) == set(range(5))
    min_squared_distances = compute_squared_distances(
        clusters_pdf["cluster"].to_numpy()
    ).min(axis=1)
    assert clusters_pdf["squared_distance"].to_numpy() == pytest.approx(
        min_squared_distances
    )
    for trial_assignments in np.random.default_rng(1).integers(
        0, 5, (100, len(points))
    ):
        for _ in range(20):
            trial_assignments = compute_squared_distances(trial_assignments).argmin(
                axis=1
            )
        assert (
            min_squared_distances.sum()
            <= 1.1 * compute_squared_distances(trial_assignments).min(axis=1).sum()
        )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(frame):
    rows = [(1, "G", 0.5), (2, "G", 0.5), (2, "D", 0.0), (3, "D", 0.25)]
    results_df = frame(
        rows, "district_code bigint, party_label string, vote_share double"
    )
    assert collect_sorted_rows(cluster_districts(results_df, 5)) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
        (3, 1, 0.0),
    ]
    assert cluster_districts(results_df.limit(0), 5).collect() == []
