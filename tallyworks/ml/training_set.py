"""Training data validation, label encoding and reproducible stratified splits."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyworks.errors import TrainingDataError
from tallyworks.ml.features import ROW_KEY, TARGET
from tallyworks.operators.frames import collect_bounded
from tallyworks.operators.numbering import number_rows
from tallyworks.storage import materialize

SEED = 42
NUM_FOLDS = 5
TEST_FRACTION = 0.2
UNKNOWN_CLASS = "Unknown"
TRAINING_TASKS_SETTING = "spark.tallyworks.trainingTasks"


@dataclass(frozen=True)
class Split:
    """Rows with a ``fold`` column. Each fold is predicted by a model trained on all other rows.

    Rows with a null fold are used only for training.
    """

    rows: DataFrame
    n_folds: int


@dataclass(frozen=True)
class TrainingSet:
    """Rows with a ``label`` column holding the target value's index in the sorted ``classes``."""

    rows: DataFrame
    row_key: Sequence[str]
    feature_columns: Sequence[str]
    class_sizes: Mapping[str, int]

    @property
    def classes(self) -> list[str]:
        """The class names in label order."""
        return list(self.class_sizes)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    def class_name(self, label_col: str) -> Column:
        """Decode a label or prediction column into class names."""
        return lookup_by_label(self.classes, label_col)

    def usable_folds(self, n_folds: int = NUM_FOLDS) -> int:
        """Return ``n_folds``, capped at the size of the smallest class."""
        return min(n_folds, *self.class_sizes.values())

    def summary(self, n_folds: int = NUM_FOLDS) -> DataFrame:
        """Return each class's index, row count and balanced weight, with the usable fold count."""
        return (
            self.rows.groupBy("label")
            .count()
            .select(
                self.class_name("label").alias("class_name"),
                col("label").alias("class_index"),
                col("count").alias("n_rows"),
                lookup_by_label(
                    balanced_weights(list(self.class_sizes.values()))
                ).alias("weight"),
                lit(self.usable_folds(n_folds)).alias("usable_folds"),
            )
        )

    def folds(self, n_folds: int = NUM_FOLDS, seed: int = SEED) -> Split:
        """Create shuffled, stratified folds. Each has every class; sizes differ by at most one."""
        self.require_two_rows_per_class()
        return self.deal(self.usable_folds(n_folds), seed)

    def deal(self, n_folds: int, seed: int = SEED) -> Split:
        """Assign rows round-robin to exactly ``n_folds`` folds, even if a class has fewer rows."""
        if n_folds < 2:
            raise TrainingDataError("Cross-validation needs at least two folds")
        fold = pmod("place", lit(n_folds)).cast("int")
        return Split(
            self._shuffled(seed).withColumn("fold", fold).drop("place"), n_folds
        )

    def test_size(self, test_fraction: float = TEST_FRACTION) -> int:
        """Return the number of test rows that :meth:`holdout` selects, rounding up."""
        return math.ceil(self.n_rows * Fraction(str(test_fraction)))

    def holdout(
        self,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
        allow_single_rows: bool = False,
    ) -> Split:
        """Create a single test fold of exact size, stratified to within one row per class."""
        if not allow_single_rows:
            self.require_two_rows_per_class()
        n_test = self.test_size(test_fraction)
        if not 0 < n_test < self.n_rows:
            raise TrainingDataError(
                f"A test share of {test_fraction} leaves one side without rows"
            )
        sizes = list(self.class_sizes.values())
        class_starts = accumulate(sizes, initial=0)
        test_ends = [
            start + quota
            for start, quota in zip(class_starts, apportion(n_test, sizes))
        ]
        fold = when(col("place") < lookup_by_label(test_ends), 0)
        return Split(self._shuffled(seed).withColumn("fold", fold).drop("place"), 1)

    def require_two_rows_per_class(self) -> None:
        """Raise if any class is too small to appear in both the training and test sets."""
        if too_small := [name for name, size in self.class_sizes.items() if size < 2]:
            raise TrainingDataError(
                f"Every class needs two rows to be split, unlike {too_small}"
            )

    def _shuffled(self, seed: int) -> DataFrame:
        """Add a row number, ``place``, ordered by label and then by a seeded hash of the row key.

        The order is independent of input partitioning, and a class can span multiple partitions.
        """
        key_hash = xxhash64(lit(seed), *self.row_key)
        return number_rows(self.rows, "place", ["label", key_hash, *self.row_key])


def build_training_set(
    df: DataFrame,
    target_col: str = TARGET,
    row_key: Sequence[str] = ROW_KEY,
    feature_columns: Sequence[str] | None = None,
    allow_single_class: bool = False,
) -> TrainingSet:
    """Validate ``df`` for classifier training and encode ``target_col`` as class indices.

    ``feature_columns`` defaults to every column except the target.
    """
    if target_col not in df.columns:
        raise TrainingDataError(f"The target column {target_col!r} is absent")
    training_df = materialize(df)
    target_str = col(target_col).cast("string")
    sizes = dict(
        collect_bounded(
            training_df.groupBy(target_str).count(), f"classes in {target_col}"
        )
    )
    if not sizes:
        raise TrainingDataError("There are no rows to train on")
    if list(sizes) == [None]:
        raise TrainingDataError(f"The target column {target_col!r} holds only nulls")
    if None in sizes:
        sizes[UNKNOWN_CLASS] = sizes.get(UNKNOWN_CLASS, 0) + sizes.pop(None)
    if len(sizes) < 2 and not allow_single_class:
        raise TrainingDataError(
            f"The target column {target_col!r} holds a single class"
        )

    sizes = dict(sorted(sizes.items()))
    label = (
        array_position(lit(list(sizes)), coalesce(target_str, lit(UNKNOWN_CLASS))) - 1
    )
    features = feature_columns or [
        column for column in df.columns if column != target_col
    ]
    return TrainingSet(
        training_df.withColumn("label", label.cast("int")), row_key, features, sizes
    )


def split_name() -> Column:
    """Return a ``split`` column marking each row of a holdout split as ``train`` or ``test``."""
    return expr("IF(fold IS NULL, 'train', 'test') AS split")


def lookup_by_label(values: Sequence, label_col: str = "label") -> Column:
    """Return the element of ``values`` at each row's class index."""
    return lit(list(values))[col(label_col).cast("int")]


def balanced_weights(class_sizes: Sequence[int]) -> list[float]:
    """Compute per-class row weights that give every non-empty class the same total weight."""
    weight_per_class = sum(class_sizes) / sum(size > 0 for size in class_sizes)
    return [weight_per_class / size if size else 0.0 for size in class_sizes]


def get_training_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for iterative training.

    Reads :data:`TRAINING_TASKS_SETTING` from the session, defaulting to the cluster's core count.
    """
    return int(
        spark.conf.get(
            TRAINING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
    )


def apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method.

    Single-row classes are rounded up last, so they stay in the training set where possible.
    """
    quotas, remainders = zip(*(divmod(total * size, sum(sizes)) for size in sizes))
    priority_order = sorted(
        range(len(sizes)), key=lambda i: (sizes[i] == 1, -remainders[i])
    )
    rounded_up = set(priority_order[: total - sum(quotas)])
    return [quota + (i in rounded_up) for i, quota in enumerate(quotas)]
