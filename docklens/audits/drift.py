"""Schema drift detection for the fields and JSON types in raw API responses.

Normalisation defaults a renamed count to 0 and a retyped flag to false, so such changes never
fail a load. This audit inspects records before normalisation, without assuming a schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from docklens.functions.clock import DAY, interval_no
from docklens.functions.parsing import parse_json_document, extract_json_object
from docklens.operators.frames import (
    explode_range,
    union_by_name,
    total,
    with_column_once,
)
from docklens.operators.scans import with_preceding_aggregates
from docklens.schemas import schema
from docklens.session import scoped_settings
from docklens.sources.scratch import materialize, materialize_with_metrics

_PATH_COLUMNS = ["field", "subfield"]

# Maps Spark variant type names to JSON types. All unlisted types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Report record count and current and previous share per collection cycle, path and JSON type.

    A path is a top-level field or a field nested one level below it. Records missing a path seen
    in any cycle are counted under the type ``absent``. ``previous_share`` comes from the previous
    non-empty cycle, and ``is_new`` marks the first cycle with a given path and type. Unreadable
    pages and non-object elements are skipped; duplicates are counted each time they occur.
    """
    with scoped_settings(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        path_counts = materialize(_count_paths(pages))
    is_root_path = F.isnull("field")
    cycles, metrics = materialize_with_metrics(
        _index_cycles(path_counts.filter(is_root_path)), n=F.count("*")
    )
    observed_paths = path_counts.filter(~is_root_path).join(cycles, "collected_at")

    cycle_no = F.col("cycle_no")
    share = F.col("records") / F.col("cycle_records")
    path_window = Window.partitionBy(*_PATH_COLUMNS, "json_type").orderBy(cycle_no)
    last_seen_cycle = F.lag(cycle_no).over(path_window)
    prev_share = F.when(last_seen_cycle == cycle_no - 1, F.lag(share).over(path_window))
    return union_by_name(
        observed_paths, _count_missing_paths(observed_paths, cycles, metrics["n"])
    ).select(
        "collected_at",
        *_PATH_COLUMNS,
        "json_type",
        "records",
        share.alias("share"),
        prev_share.when(cycle_no > 0, 0.0).alias("previous_share"),
        last_seen_cycle.isNull().alias("is_new"),
    )


def _object_entries(value: Column) -> Column:
    """Return a JSON object's ``key``/``value`` entries, or null for any other JSON value."""
    return F.map_entries(value.try_cast("map<string, variant>"))


def _count_paths(pages: DataFrame) -> DataFrame:
    """Count records per cycle, path and type. The root path (null field) holds the total count."""

    def build_path(field: Column, subfield: Column, value: Column) -> Column:
        variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
        return F.struct(
            field.alias("field"), subfield.alias("subfield"), variant_type.alias("kind")
        )

    def extract_paths(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        nested_paths = F.transform(
            _object_entries(value),
            lambda child: build_path(name, child["key"], child["value"]),
        )
        return F.concat(
            F.array(build_path(name, null_name, value)),
            F.coalesce(nested_paths, F.array()),
        )

    null_name = F.lit(None).cast("string")
    document = parse_json_document(F.col("body"), schema(results=VariantType()))
    elements = extract_json_object(F.col("document"))["results"].try_cast(
        "array<variant>"
    )
    root_path = F.array(build_path(null_name, null_name, F.lit(None).cast("variant")))
    paths = F.concat(
        root_path,
        F.flatten(F.transform(_object_entries(F.col("element")), extract_paths)),
    )
    type_cases = [
        F.when(F.col("kind") == spark_type, json_type)
        for spark_type, json_type in _JSON_TYPES.items()
    ]
    return (
        with_column_once(pages, "document", document)
        .select("collected_at", F.explode(elements).alias("element"))
        .select("collected_at", F.inline(paths))
        .groupBy(
            "collected_at",
            *_PATH_COLUMNS,
            F.coalesce(*type_cases, F.lit("number")).alias("json_type"),
        )
        .agg(F.count("*").alias("records"))
    )


def _index_cycles(cycles: DataFrame) -> DataFrame:
    """Return each cycle's record count and zero-based chronological index."""
    cycle_sizes = cycles.select("collected_at", F.col("records").alias("cycle_records"))
    collected_at = F.col("collected_at")
    day = interval_no("collected_at", DAY)
    return with_preceding_aggregates(
        cycle_sizes, [], collected_at, day, cycle_no=(F.sum, F.lit(1))
    ).fillna(0, ["cycle_no"])


def _count_missing_paths(
    observed_paths: DataFrame, cycles: DataFrame, cycle_count: int
) -> DataFrame:
    """Count the records missing each path in each cycle, omitting zero counts."""
    paths = observed_paths.select(*_PATH_COLUMNS).distinct()
    expected_paths = explode_range(paths, "cycle_no", F.lit(0), F.lit(cycle_count - 1))
    missing_count = F.col("cycle_records") - F.col("records")
    return (
        union_by_name(observed_paths, expected_paths)
        .groupBy("cycle_no", *_PATH_COLUMNS)
        .agg(total("records"))
        .join(cycles, "cycle_no")
        .withColumns({"records": missing_count, "json_type": F.lit("absent")})
        .filter(F.col("records") > 0)
    )
