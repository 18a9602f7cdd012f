"""Shared DataFrame helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for use in charts and notebooks."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    With plain ``withColumn``, the optimizer inlines the expression into every filter on it.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals without starting Python workers."""
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema_ddl}>>"))
    )


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def total(name: str) -> Column:
    """Sum a column, keeping its name and returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def explode_range(
    df: DataFrame, name: str, start: Column, end: Column, chunk: int = 10_000
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, or none for an empty range.

    Long ranges are generated in chunks so that no task materializes the full range as one array.
    """
    # Spark evaluates a constant range even if all rows are filtered out, so bounds must be ordered.
    chunks_df = df.filter(start <= end).withColumn("_last", F.greatest(start, end))
    chunks_df = chunks_df.withColumn(
        "_start", F.explode(F.sequence(start, "_last", F.lit(chunk)))
    )
    chunk_end = F.least(F.col("_start") + (chunk - 1), "_last")
    return chunks_df.withColumn(name, F.explode(F.sequence("_start", chunk_end))).drop(
        "_start", "_last"
    )
