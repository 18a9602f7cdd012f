"""Helpers for building document keys and joining results back to documents without data skew."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docklens.session import scoped_settings
from docklens.sources.files import OwnFolder
from docklens.sources.scratch import workspace

DOCUMENT_KEY_TYPE = "struct<unnumbered: boolean, doc_id: long, variant: long>"
ARROW_DOCUMENT_KEY_TYPE = pa.struct(
    {"unnumbered": "bool", "doc_id": "int64", "variant": "int64"}
)

# At most this many keys are broadcast, so no shuffled key has more than 1/2000 of the rows.
MAX_HOT_KEYS = 2_000
_MIN_HOT_KEY_ROWS = 100


def document_key(*content_columns: str) -> Column:
    """Build the ``doc`` key from the document id, plus a content hash for null or reused ids.

    Keys sort by id, nulls last. Only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_columns).alias("variant"),
    ).alias("doc")


def row_struct(df: DataFrame, without: str | None = None) -> Column:
    """Wrap the columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    quoted = [
        "`" + name.replace("`", "``") + "`" for name in df.columns if name != without
    ]
    return F.struct(*quoted).alias("row")


def select_documents(
    docs: DataFrame, selected_keys: DataFrame, key: Column
) -> DataFrame:
    """Return one matching row of ``docs``, with all columns, per ``doc`` in ``selected_keys``."""
    tie_break = F.to_json(row_struct(docs, without="text"))
    # Cast to the stored key type so the window and the join share one shuffle of the texts.
    key = key.cast(DOCUMENT_KEY_TYPE).alias("doc")
    keyed = docs.select(key, row_struct(docs), tie_break.alias("tie_break"))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("tie_break"))
    deduplicated = keyed.withColumn("turn", row_number).filter(F.col("turn") == 1)
    return deduplicated.join(selected_keys.select("doc"), "doc").select("row.*")


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    spread: str,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per key, handling skewed join keys.

    The ``weight`` column of ``lookup_df`` holds each key's row count in ``df``. Hot keys are
    resolved by a broadcast join. Their rows, and rows with a null key, are then salted with a hash
    of the ``spread`` column to distribute them across partitions in the shuffle join.
    """
    value_columns = [name for name in lookup_df.columns if name not in join_keys]
    hot_lookup = (
        lookup_df.filter(F.col(weight) >= _MIN_HOT_KEY_ROWS)
        .orderBy(F.desc(weight), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, F.struct(*value_columns).alias("_heavy"))
    )
    needs_salt = reduce(
        or_, [F.col(key).isNull() for key in join_keys], F.col("_heavy").isNotNull()
    )
    # Always 0, but a literal would be constant-folded, removing the salt from the join keys.
    zero_salt = F.least(F.col(weight), F.lit(0)).cast("long")
    shuffle_lookup = lookup_df.select(
        *join_keys, zero_salt.alias("_salt"), F.struct(*value_columns).alias("_light")
    )
    return (
        df.join(F.broadcast(hot_lookup), list(join_keys), "left")
        .withColumn("_salt", F.when(needs_salt, F.xxhash64(spread)).otherwise(0))
        .join(shuffle_lookup, [*join_keys, "_salt"], "left")
        .withColumn("_found", F.coalesce("_heavy", "_light"))
        .select(*df.columns, "_found.*")
    )


def with_label(df: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Join a binary ``label`` on ``doc_id``, dropping rows with no valid label or conflicting ones."""
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return df.join(
        label_ranges.filter(F.col("label") == F.col("highest")).drop("highest"),
        "doc_id",
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def stepwise(spark: SparkSession, purpose: str) -> Iterator[OwnFolder]:
    """Yield a workspace where each step's shuffle files are deleted once it is materialized."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scoped_settings(spark, cleanup_conf), workspace(spark, purpose) as scratch_dir:
        yield scratch_dir
