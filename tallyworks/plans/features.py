"""Jobs that prepare model input: the feature table, its encodings and splits, and the baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.ml import comparison, scores
from tallyworks.ml.encoding import (
    build_category_table,
    fit_encoder,
    build_indicator_rows,
)
from tallyworks.ml.features import ROUNDS, ROW_KEY, TARGET
from tallyworks.ml.training_set import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    split_name,
    build_training_set,
)
from tallyworks.plans.inputs import Inputs
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse.schema import MUNICIPAL, PRESIDENTIAL


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    target_type: str = PRESIDENTIAL,
    secondary_type: str = MUNICIPAL,
    past_only: bool = False,
    rounds: Sequence[int] | None = ROUNDS,
) -> DataFrame:
    """Build features and a won/lost label per district and party of the latest target election.

    The features are the vote shares and turnout of the previous target election and the last two
    secondary elections. ``rounds=None`` produces columns for every round of those elections.
    """
    history = Inputs(spark, data_dir).history(
        target_type, secondary_type, all_years=past_only
    )
    roles = history.roles(target_type, secondary_type, past_only=past_only)
    return history.feature_table(roles, rounds)


def feature_table_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build municipal winner features using only elections strictly before the target year."""
    return build_feature_table(spark, data_dir, MUNICIPAL, PRESIDENTIAL, past_only=True)


def training_class_summary(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> DataFrame:
    """Validate the training rows, and return each class's index, size and balancing weight."""
    return build_training_set(build_feature_table(spark, data_dir), target).summary()


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Centre and scale every numeric feature, and save the statistics as ``encoder`` for reuse."""
    features_df = materialize(build_feature_table(spark, data_dir))
    encoder = fit_encoder(features_df, features_df.drop(TARGET).columns)
    encoder.save(spark, f"{resolve_output_folder(spark, output_dir)}/encoder")
    return encoder.scaled_values(features_df, ROW_KEY)


def one_hot_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode parties with the previous election's categories; unseen ones are all zeros."""
    history = Inputs(spark, data_dir).history()
    previous, latest = history.last_two(PRESIDENTIAL)
    categories_df = build_category_table(
        history.results.filter(previous.matches()), "party_label"
    )
    keys_df = history.results.filter(latest.matches()).select(*ROW_KEY).distinct()
    return build_indicator_rows(keys_df, "party_label", categories_df)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign the feature rows to shuffled folds, stratified by the won/lost label."""
    split = build_training_set(build_feature_table(spark, data_dir, rounds=())).folds(
        folds, seed
    )
    return split.rows.select(
        *ROW_KEY, TARGET, lit(split.n_folds).alias("n_folds"), "fold"
    )


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the feature rows into training and test sets, stratified by the won/lost label."""
    dataset = build_training_set(build_feature_table(spark, data_dir, rounds=()))
    n_test = lit(dataset.test_size(test_share)).cast("bigint").alias("n_test")
    return dataset.holdout(test_share, seed).rows.select(
        *ROW_KEY, TARGET, n_test, split_name()
    )


def baseline_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices for three rule-based baselines, e.g. predicting the last winner."""
    matrices_df = comparison.baseline_matrices(Inputs(spark, data_dir).history())
    return matrices_df.select("model", "actual", "predicted", "n_rows")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy and weighted F1 of the three baselines that a trained model must beat."""
    return scores.rank_models(baseline_confusion_matrices(spark, data_dir))
