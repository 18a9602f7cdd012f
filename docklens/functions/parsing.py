"""Parsers for untrusted text. Malformed input returns null and never fails the job."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from docklens.functions import reusable
from docklens.schemas import BOOLEAN, STRING, schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# These field names are random so that the input cannot spoof them.
_VALUES, _END = (f"member_{uuid4().hex}" for _ in range(2))

# Rejects timestamps outside the years 1 to 9999 in UTC, or whose offset could put them outside.
_DATE_RANGE_GUARD = r"^(?!0000|0001-01-01.*\+(?!00:?00)|9999-12-31.*-)"
_DATETIME_PATTERN = (
    _DATE_RANGE_GUARD + r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
)
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_ISO_BASIC_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})"
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_json_document(text: Column, object_schema: StructType) -> Column:
    """Parse text that should be exactly one JSON object. Unpack it with ``extract_json_object``.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array and is valid only if the next element is a sentinel. Input that closes the
    array early cannot reopen it, because the array's field name is random.
    """
    wrapped = F.concat(F.lit(f'{{"{_VALUES}":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    array_type = ArrayType(StructType([*object_schema, *schema(**{_END: BOOLEAN})]))
    return F.from_json(
        wrapped, schema(**{_VALUES: array_type}, fault=STRING), STRICT_JSON_OPTIONS
    )


def extract_json_object(document: Column) -> Column:
    """Return the parsed object, or null unless the input was one object with valid field types."""
    values = document[_VALUES]
    is_valid = (
        (F.size(values) == 2) & F.get(values, 1)[_END] & document["fault"].isNull()
    )
    return F.when(is_valid, F.get(values, 0))


@reusable
def iso_instant(name: str) -> Column:
    """Parse a full ISO-8601 date and time, assuming UTC if it has no offset.

    A plain cast would also accept ``2025``, and would parse ``10:00:00`` with today's date.
    """

    def with_utc_offset(text: Column) -> Column:
        return F.when(
            text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text
        ).when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))

    iso_extended = F.regexp_replace(
        F.translate(name, ",", "."), _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    return F.coalesce(
        with_utc_offset(F.col(name)), with_utc_offset(iso_extended)
    ).try_cast("timestamp")


def parse_lenient_count(text: Column) -> Column:
    """Parse a feed count, truncating decimals. Return 0 if null or empty, and null if invalid."""
    return F.when(text.isNull() | (text == ""), 0).otherwise(
        F.coalesce(
            text.try_cast("int"),
            F.when(
                text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int")
            ),
        )
    )
