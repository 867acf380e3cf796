"""Backtesting and forecasting with the logistic regression model."""

import logging
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tallyworks.ml import fitting, scores
from tallyworks.ml.classifiers import Logistic
from tallyworks.ml.features import (
    LOST,
    ROW_KEY,
    TARGET,
    WON,
    ElectionHistory,
    ElectionRoles,
)
from tallyworks.ml.training_set import build_training_set
from tallyworks.storage import materialize

log = logging.getLogger(__name__)


def train(history: ElectionHistory, roles: ElectionRoles) -> PipelineModel:
    """Fit the feature encoding and logistic regression on all rows of the target election."""
    return fitting.encode(build_training_set(history.feature_table(roles))).fit(
        Logistic()
    )


def backtest(history: ElectionHistory) -> DataFrame:
    """Predict the latest election with a model trained on the previous one, and log the metrics.

    All features predate their target election, so the metrics reflect out-of-time performance.
    """
    test_roles = history.roles(past_only=True)
    train_roles = history.roles(
        target_year=test_roles.target_year_1.year, past_only=True
    )
    years = {
        "train_year": lit(train_roles.target.year),
        "test_year": lit(test_roles.target.year),
    }
    test_df = history.feature_table(test_roles).withColumns(years)
    model = train(history, train_roles)
    predictions = materialize(
        fitting.predict(model, test_df, [*ROW_KEY, TARGET, *years])
    )

    label_sql = f"int({TARGET} = '{WON}') AS label"
    eval_df = predictions.selectExpr("'logistic' AS model", label_sql, "prediction")
    metrics = scores.rank_models(scores.confusion_matrix(eval_df, [LOST, WON])).first()
    log.info(
        "Out of time: accuracy %.4f, weighted F1 %.4f",
        metrics.accuracy,
        metrics.f1_weighted,
    )
    return predictions


def forecast(
    history: ElectionHistory, roles: ElectionRoles, model: PipelineModel
) -> DataFrame:
    """Predict win probabilities for the election after the target, and flag district favourites.

    Scores the target's districts and parties, using its results as the previous-election features.
    """
    features = history.feature_table(replace(roles, target_year_1=roles.target))
    rank_window = Window.partitionBy("district_code").orderBy(
        desc("probability"), "party_label"
    )
    return fitting.predict(model, features, ROW_KEY).select(
        *ROW_KEY,
        col("probability").alias("win_probability"),
        (row_number().over(rank_window) == 1).alias("is_favourite"),
    )
