"""Feature vector encoding, with statistics fitted on training data only.

MLlib's scaler uses the sample standard deviation, but these models require the population standard
deviation. All statistics are therefore computed with aggregations and applied as column expressions.
High-cardinality categoricals use sparse vectors to keep the query plan small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, sequence
from pyspark.sql.types import NumericType

from tallyworks.operators.frames import (
    collect_bounded,
    collect_distinct_values,
    local_frame,
    quoted,
)
from tallyworks.operators.numbering import number_rows
from tallyworks.sources.versions import StoredTable, save_table

# Up to this many indicators, dense vectors are faster to build and read than sparse vectors.
MAX_DENSE_INDICATORS = 32


class ScalerStats(NamedTuple):
    """Mean and population standard deviation of a numeric column."""

    mean: float
    deviation: float

    def applied_to(self, column: str) -> str:
        """Return a SQL expression that standardizes ``column``. Constant columns map to 0."""
        if self.deviation == 0:
            return "0D"
        return f"({quoted(column)} - {self.mean!r}D) / {self.deviation!r}D"


@dataclass(frozen=True)
class Encoder:
    """Standardizes numeric columns and one-hot encodes categorical columns.

    No category is dropped, and unseen categories are encoded as all zeros.
    """

    scales: Mapping[str, ScalerStats]
    categories: Mapping[str, Sequence[str]]

    def features(self) -> list[str]:
        """Return the feature names in vector order."""
        categories = self.categories
        return [
            *self.scales,
            *(
                f"{column}={value}"
                for column in categories
                for value in categories[column]
            ),
        ]

    def is_dense(self) -> bool:
        """Return whether there are few enough categories to use one expression per category."""
        return sum(map(len, self.categories.values())) <= MAX_DENSE_INDICATORS

    def entries(self) -> list[str]:
        """Return a SQL expression for each feature. NaN becomes null, which all models reject."""
        exprs = [
            f"nanvl({stats.applied_to(name)}, NULL)"
            for name, stats in self.scales.items()
        ]
        for column, vocabulary in self.categories.items():
            exprs += [
                f"double(string({quoted(column)}) <=> {_sql_string_literal(value)})"
                for value in vocabulary
            ]
        return exprs

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the same ``features`` column as :meth:`pipeline`, using one projection when dense."""
        if not self.is_dense():
            return self.pipeline().transform(df)
        return df.withColumn(
            "features", array_to_vector(array(*map(expr, self.entries())))
        )

    def pipeline(self) -> PipelineModel:
        """Return built-in MLlib stages that add the ``features`` vector and can be saved with a model."""
        feature_cols = []
        select_exprs = ["*"]
        vectorizers = []
        for n, (column, stats) in enumerate(self.scales.items()):
            feature_cols.append(f"_scaled_{n}")
            select_exprs.append(f"{stats.applied_to(column)} AS _scaled_{n}")
        for n, (column, vocabulary) in enumerate(self.categories.items()):
            if vocabulary:
                feature_cols.append(f"_indicators_{n}")
                select_exprs.append(
                    f"array_compact(array(string({quoted(column)}))) AS _category_{n}"
                )
                vectorizers.append(
                    CountVectorizerModel.from_vocabulary(
                        list(vocabulary), f"_category_{n}", feature_cols[-1]
                    )
                )
        sql_transformer = SQLTransformer(
            statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__"
        )
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return PipelineModel([sql_transformer, *vectorizers, assembler])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics as a table that :func:`load_encoder` can load for new data."""
        rows = [(column, *stats, None) for column, stats in self.scales.items()]
        rows += [
            (column, None, None, vocabulary)
            for column, vocabulary in self.categories.items()
        ]
        schema = "position int, name string, mean double, deviation double, known array<string>"
        save_table(
            local_frame(spark, [(n, *row) for n, row in enumerate(rows)], schema), path
        )

    def scaled_values(
        self, df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Unpivot numeric features into rows of raw value, scaling statistics and scaled value."""
        structs_sql = ", ".join(f"""struct(
                {_sql_string_literal(column)} AS feature, double({quoted(column)}) AS raw_value,
                {stats.mean!r}D AS mean, {stats.deviation!r}D AS deviation,
                {stats.applied_to(column)} AS scaled_value
            )""" for column, stats in self.scales.items())
        return df.selectExpr(*passthrough_cols, f"inline(array({structs_sql}))")


def build_category_table(df: DataFrame, column: str) -> DataFrame:
    """Return distinct non-null values as ``category``, with a ``category_index`` in sort order."""
    categories_df = (
        df.select(col(column).cast("string").alias("category")).dropna().distinct()
    )
    indexed_df = number_rows(categories_df, "category_index", ["category"])
    return indexed_df.withColumn("category_index", col("category_index").cast("int"))


def build_indicator_rows(
    df: DataFrame, column: str, categories_df: DataFrame
) -> DataFrame:
    """Pair each row with every :func:`build_category_table` entry and add a one-hot ``indicator``.

    Uses a salted join, replicating the categories for each salt, so neither side is collected.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_df = categories_df.withColumn(
        "_share", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    is_category = col(column).cast("string").eqNullSafe(col("category"))
    return (
        df.withColumn("_share", pmod(F.hash(*df.columns), lit(n_salts)))
        .join(replicated_df, "_share")
        .select(
            *df.columns,
            *categories_df.columns,
            is_category.cast("int").alias("indicator"),
        )
    )


def fit_encoder(df: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit an :class:`Encoder` on ``columns``, inferring numeric or categorical from the schema."""
    schema = df.schema
    numeric_cols = [
        column for column in columns if isinstance(schema[column].dataType, NumericType)
    ]
    # Detect constant columns by range, since rounding can give them a tiny nonzero standard deviation.
    agg_exprs = [
        f"struct(avg(double({c})), IF(min({c}) < max({c}), stddev_pop({c}), 0D))"
        for c in map(quoted, numeric_cols)
    ]
    stats_row = df.selectExpr(*agg_exprs).first() if numeric_cols else []
    return Encoder(
        scales={
            column: ScalerStats(*stats)
            for column, stats in zip(numeric_cols, stats_row)
        },
        categories={
            column: collect_distinct_values(
                df.select(col(quoted(column)).cast("string")), column
            )
            for column in columns
            if column not in numeric_cols
        },
    )


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load the latest encoder saved at ``path``."""
    rows = sorted(collect_bounded(StoredTable(spark, path).read(), "features"))
    return Encoder(
        scales={
            row.name: ScalerStats(row.mean, row.deviation)
            for row in rows
            if row.known is None
        },
        categories={row.name: row.known for row in rows if row.known is not None},
    )


def _sql_string_literal(value: str) -> str:
    """Return a SQL string literal for a data value, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"
