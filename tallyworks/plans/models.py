"""Jobs that train, compare and apply classifiers that predict district winners.

Forests and boosted trees train on at most ``max_training_rows`` rows, but still score every
row. ``past_only`` and ``rounds`` select the features as in ``build_feature_table``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyworks.ml import fitting, forecasting, scores
from tallyworks.ml.classifiers import (
    MAX_TRAINING_ROWS,
    BoostedTrees,
    CalibratedLogistic,
    Classifier,
    Logistic,
    RandomForest,
    standard_classifiers,
)
from tallyworks.ml.comparison import Comparison, compare_classifiers
from tallyworks.ml.features import (
    LOST,
    ROUNDS,
    ROW_KEY,
    TARGET,
    WON,
    build_district_table,
)
from tallyworks.ml.importance import permutation_importance
from tallyworks.ml.profiles import cluster_districts
from tallyworks.ml.training_set import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    TrainingSet,
    split_name,
    build_training_set,
)
from tallyworks.operators.frames import collect_distinct_values, union_all
from tallyworks.plans.features import build_feature_table
from tallyworks.plans.ingest import ingest_all
from tallyworks.plans.inputs import Inputs
from tallyworks.session import map_concurrently
from tallyworks.sources.versions import save_table
from tallyworks.storage import materialize, resolve_output_folder
from tallyworks.warehouse.schema import MUNICIPAL, PRESIDENTIAL


def compare_models_cross_validated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    target_type: str = PRESIDENTIAL,
    secondary_type: str = MUNICIPAL,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    classifiers: Mapping[str, Classifier] | None = None,
    past_only: bool = False,
    rounds: Sequence[int] | None = ROUNDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank logistic regression, random forest and boosted trees by stratified cross-validation.

    Writes each model's confusion matrix and class order to ``confusion_matrices``.
    """
    features_df = build_feature_table(
        spark, data_dir, target_type, secondary_type, past_only, rounds
    )
    classifiers = classifiers or standard_classifiers(seed, max_training_rows)
    comparison = compare_classifiers(
        build_training_set(features_df, target), 0.0, folds, seed, classifiers
    )
    report_df = _publish_comparison(
        comparison, resolve_output_folder(spark, output_dir)
    )
    return report_df.select(
        "model", lit(comparison.n_folds).alias("folds"), *report_df.columns[1:]
    )


def compare_models_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    target_type: str = PRESIDENTIAL,
    secondary_type: str = MUNICIPAL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    classifiers: Mapping[str, Classifier] | None = None,
    past_only: bool = False,
    rounds: Sequence[int] | None = ROUNDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank the three classifiers on a single stratified holdout set.

    Writes each model's confusion matrix and class order to ``confusion_matrices``.
    """
    features_df = build_feature_table(
        spark, data_dir, target_type, secondary_type, past_only, rounds
    )
    dataset = build_training_set(features_df, target)
    classifiers = classifiers or standard_classifiers(seed, max_training_rows)
    comparison = compare_classifiers(
        dataset, test_share, seed=seed, classifiers=classifiers
    )
    return _publish_comparison(comparison, resolve_output_folder(spark, output_dir))


def compare_models_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifiers: Mapping[str, Classifier] | None = None,
    target: str = TARGET,
    target_type: str = PRESIDENTIAL,
    secondary_type: str = MUNICIPAL,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    past_only: bool = False,
    rounds: Sequence[int] | None = ROUNDS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Run the pipeline end to end: clean both sources, load a warehouse, and rank the models on it.

    With a ``test_share`` of 0, the models are cross-validated over ``folds`` folds instead.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingest_all(spark, data_dir, folder)
    features_df = build_feature_table(
        spark, folder, target_type, secondary_type, past_only, rounds
    )
    dataset = build_training_set(features_df, target)
    classifiers = classifiers or standard_classifiers(seed, max_training_rows)
    report_df = _publish_comparison(
        compare_classifiers(dataset, test_share, folds, seed, classifiers), folder
    )
    n_districts = dataset.rows.select("district_code").distinct().count()
    sizes = {"feature_rows": dataset.n_rows, "districts": n_districts}
    return report_df.select(
        "model",
        *(lit(size).cast("bigint").alias(name) for name, size in sizes.items()),
        *report_df.columns[1:],
    )


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET,
    target_type: str = PRESIDENTIAL,
    secondary_type: str = MUNICIPAL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    classifiers: Mapping[str, Classifier] | None = None,
    past_only: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank the features by permutation importance on the holdout set, for each classifier.

    Features are built from every round of the source elections. Each feature is permuted
    five times across the test rows, without retraining.
    """
    features_df = build_feature_table(
        spark, data_dir, target_type, secondary_type, past_only, None
    )
    dataset = build_training_set(features_df, target)
    classifiers = classifiers or standard_classifiers(seed, max_training_rows)
    return permutation_importance(
        dataset, dataset.holdout(test_share, seed), classifiers, seed=seed
    )


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model on all rows, write its ``coefficients``, and score those rows."""
    dataset = _build_training_set(spark, data_dir)
    encoded = fitting.encode(dataset)
    model = encoded.fit(Logistic())
    save_table(
        encoded.coefficients(model),
        f"{resolve_output_folder(spark, output_dir)}/coefficients",
    )
    predictions_df = fitting.predict(model, dataset.rows, [*ROW_KEY, TARGET])
    return predictions_df.select(*ROW_KEY, TARGET, *_prediction_columns())


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient of each standardized feature and party, in log-odds of winning."""
    encoded = fitting.encode(_build_training_set(spark, data_dir))
    return encoded.coefficients(encoded.fit(Logistic()))


def random_forest_out_of_fold(
    spark: SparkSession, data_dir: str, forest: RandomForest = RandomForest()
) -> DataFrame:
    """Return out-of-fold predictions per district and party from a class-balanced random forest."""
    dataset = _build_training_set(spark, data_dir)
    predictions_df = fitting.predict_held_out(
        dataset, dataset.folds(), {"random_forest": forest}
    )
    return predictions_df.select(
        *ROW_KEY,
        dataset.class_name("label").alias(TARGET),
        "fold",
        *_prediction_columns(),
    )


def boosted_trees_holdout(
    spark: SparkSession, data_dir: str, booster: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Train boosted trees on a stratified split, and predict won/lost for the held-out rows."""
    dataset = _build_training_set(spark, data_dir)
    predictions_df = fitting.with_predictions(dataset, dataset.holdout(), booster)
    return predictions_df.select(
        *ROW_KEY,
        dataset.class_name("label").alias(TARGET),
        split_name(),
        *_prediction_columns(),
    )


def boosted_trees_multiclass(
    spark: SparkSession,
    data_dir: str,
    target: str = "party_label",
    booster: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train boosted trees on a multiclass target, by default the party label."""
    dataset = _build_training_set(spark, data_dir, target)
    predictions_df = fitting.with_predictions(
        dataset, dataset.holdout(allow_single_rows=True), booster
    )
    return predictions_df.select(
        *ROW_KEY, split_name(), dataset.class_name("prediction").alias("predicted")
    )


def predict_winner_directly(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Predict each district's winning party out of fold with multinomial logistic regression."""
    features_df = materialize(build_feature_table(spark, data_dir))
    districts_df = build_district_table(
        features_df, collect_distinct_values(features_df, "party_label")
    )
    key, target = "district_code", "winner_party"
    feature_columns = districts_df.drop(key, target).columns
    dataset = build_training_set(
        districts_df, target, [key], feature_columns, allow_single_class=True
    )
    # Use stronger regularization: there are far fewer districts than feature rows, and more columns.
    classifiers = {"multinomial": Logistic(c=0.1)}
    return fitting.predict_held_out(dataset, dataset.deal(folds), classifiers).select(
        key,
        dataset.class_name("label").alias(target),
        "fold",
        dataset.class_name("prediction").alias("predicted_party"),
    )


def repeated_cross_validation(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (42, 43, 44)
) -> DataFrame:
    """Cross-validate the logistic model once per shuffle seed, to assess its stability."""
    dataset = _build_training_set(spark, data_dir)

    def cross_validate(seed: int) -> DataFrame:
        return fitting.predict_held_out(
            dataset, dataset.folds(seed=seed), {seed: Logistic()}
        )

    predictions_df = union_all(map_concurrently(spark, cross_validate, seeds))
    class_scores_df = scores.class_scores(
        scores.confusion_matrix(predictions_df, dataset.classes)
    )
    return class_scores_df.withColumnRenamed("model", "seed")


def tune_logistic_penalty(
    spark: SparkSession, data_dir: str, exponents: Sequence[int] = (-2, -1, 0, 1, 2)
) -> DataFrame:
    """Cross-validate inverse regularization strength ``c`` over powers of ten; flag the best."""
    dataset = _build_training_set(spark, data_dir)
    classifiers = {exponent: Logistic(c=10.0**exponent) for exponent in exponents}
    predictions_df = fitting.predict_held_out(dataset, dataset.folds(), classifiers)
    return scores.rank_models(
        scores.confusion_matrix(predictions_df, dataset.classes)
    ).selectExpr(
        "model AS c_exponent",
        "n_rows",
        "accuracy",
        "f1_weighted",
        "model_rank = 1 AS chosen",
    )


def calibrate_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a class-balanced model's inflated scores into out-of-fold win probabilities."""
    dataset = _build_training_set(spark, data_dir)
    predictions_df = fitting.predict_held_out(
        dataset, dataset.folds(), {"calibrated": CalibratedLogistic()}
    )
    return predictions_df.withColumn(TARGET, dataset.class_name("label")).selectExpr(
        *ROW_KEY,
        TARGET,
        "fold",
        "raw_probability AS raw_score",
        "probability AS win_probability",
    )


def temporal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the previous presidential election, predict the latest, and log the scores."""
    predictions_df = forecasting.backtest(
        Inputs(spark, data_dir).history(all_years=True)
    )
    return predictions_df.select(
        *ROW_KEY, TARGET, "train_year", "test_year", *_prediction_columns()
    )


def forecast_next_election(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the latest presidential election, save the ``model``, and forecast the next one."""
    history = Inputs(spark, data_dir).history()
    roles = history.roles()
    model_dir = f"{resolve_output_folder(spark, output_dir)}/model"
    fitting.save_model(spark, forecasting.train(history, roles), model_dir)
    return forecasting.forecast(history, roles, fitting.load_model(spark, model_dir))


def district_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster districts by their first-round vote shares in the latest presidential election."""
    latest_df = Inputs(spark, data_dir).latest_results({PRESIDENTIAL: 1})
    return cluster_districts(latest_df.filter("election_round = 1"), clusters)


def _build_training_set(
    spark: SparkSession, data_dir: str, target: str = TARGET
) -> TrainingSet:
    return build_training_set(build_feature_table(spark, data_dir), target)


def _prediction_columns() -> tuple[Column, Column]:
    probability = col("probability")
    predicted = when(probability > 0.5, WON).when(probability <= 0.5, LOST)
    return probability.alias("win_probability"), predicted.alias("predicted")


def _publish_comparison(comparison: Comparison, folder: str) -> DataFrame:
    save_table(comparison.matrices, f"{folder}/confusion_matrices")
    return comparison.report()
