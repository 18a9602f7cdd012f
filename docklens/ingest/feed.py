"""Convert landed station API pages into one message per station record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.functions.parsing import (
    STRICT_JSON_OPTIONS,
    parse_lenient_count,
    parse_json_document,
    extract_json_object,
)
from docklens.ingest.messages import message_key, message_value
from docklens.operators.frames import with_column_once
from docklens.schemas import DOUBLE, FLAG_FIELDS, STRING, STRING_ARRAY, schema

# Feed conventions: the source field for each count, the value for true, and the page size.
FEED_COUNT_FIELDS = {
    "bikes_available": "numbikesavailable",
    "mechanical_bikes": "mechanical",
    "electric_bikes": "ebike",
    "docks_available": "numdocksavailable",
    "capacity": "capacity",
}
FEED_YES = "OUI"
PAGE_SIZE = 100

_QUOTED_OBJECT_PATTERN = r'[\[,]\s*" *[{\\]'

# Counts and flags are read as strings because the feed's types for them are inconsistent.
_RECORD_SCHEMA = schema(
    **dict.fromkeys(
        ["stationcode", "name", "duedate", *FEED_COUNT_FIELDS.values(), *FLAG_FIELDS],
        STRING,
    ),
    coordonnees_geo=schema(lat=DOUBLE, lon=DOUBLE),
)


def parse_page_results(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``results``, an array of raw JSON records, or null if unparseable.

    A string element containing an encoded record would be mistaken for an object, so it is set to
    null. Only pages that may contain one are parsed a second time to identify string elements.
    """
    document = parse_json_document(F.col("body"), schema(results=STRING_ARRAY))
    raw_records = extract_json_object(F.col("document"))["results"]
    # Strings are the only JSON values that can be cast to binary.
    string_elements = F.try_variant_get(
        F.try_parse_json("body"), "$.results", "array<binary>"
    )
    non_string_records = F.zip_with(
        raw_records, string_elements, lambda text, string: F.when(string.isNull(), text)
    )
    results = F.coalesce(
        F.when(F.col("body").rlike(_QUOTED_OBJECT_PATTERN), non_string_records),
        raw_records,
    )
    parsed = with_column_once(pages, "document", document)
    return parsed.withColumn("results", results).drop("body", "document")


def record_code(record: Column) -> Column:
    """Extract the station code. Null if it is empty or missing, or the record is not an object."""
    code = F.from_json(record, schema(stationcode=STRING), STRICT_JSON_OPTIONS)[
        "stationcode"
    ]
    return F.nullif(code, F.lit(""))


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode each parseable page into one row per ``record``, with its ``position`` on the page."""
    records = F.posexplode("results").alias("position", "record")
    return parse_page_results(pages).select("page_id", "collected_at", records)


def normalize_records(records: DataFrame) -> DataFrame:
    """Extract the station fields from records that have a station code, without validating them.

    Records use their collection cycle's timestamp rather than processing time, so republishing a
    page produces the same snapshots. ``last_reported`` remains a string.
    """
    fields = F.col("fields")

    def get_string_field(source_field: str) -> Column:
        """Return a string field, defaulting to empty if absent and preserving explicit nulls."""
        is_absent = ~F.array_contains(F.json_object_keys("record"), source_field)
        return F.coalesce(fields[source_field], F.when(is_absent, ""))

    parsed = with_column_once(
        records, "fields", F.from_json("record", _RECORD_SCHEMA, STRICT_JSON_OPTIONS)
    )
    return parsed.filter(fields["stationcode"] != "").select(
        "page_id",
        "position",
        fields["stationcode"].alias("station_code"),
        get_string_field("name").alias("station_name"),
        *[
            parse_lenient_count(fields[source_field]).alias(name)
            for name, source_field in FEED_COUNT_FIELDS.items()
        ],
        *[fields[name].eqNullSafe(FEED_YES).alias(name) for name in FLAG_FIELDS],
        fields["coordonnees_geo"]["lat"].alias("latitude"),
        fields["coordonnees_geo"]["lon"].alias("longitude"),
        get_string_field("duedate").alias("last_reported"),
        "collected_at",
    )


def pages_to_messages(pages: DataFrame) -> DataFrame:
    """Convert batch or streaming pages to messages, with page ID as offset and position as index."""
    return normalize_records(explode_pages(pages)).select(
        F.col("page_id").alias("msg_offset"),
        F.col("position").alias("msg_index"),
        F.lit(0).alias("msg_partition"),
        message_key().alias("msg_key"),
        message_value().alias("msg_value"),
        F.col("collected_at").alias("received_at"),
    )
