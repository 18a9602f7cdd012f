"""Read and write Zstandard WARC archives on any file system that Spark supports.

I/O uses Spark's built-in readers and commit protocol, so task retries leave no orphaned archives.
Payloads are deduplicated: each is stored once, and duplicates become revisit records, which a join
resolves to their response in any archive. Archives are streamed on read, so they can be far larger
than executor memory.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docklens.llm.rows import skew_aware_left_join, stepwise
from docklens.llm.warc_format import (
    FRAME_MAGIC,
    SKIPPABLE_MAGICS,
    WarcRecord,
    base32_sha1,
    decode_archive,
    encode_archive,
    encode_record,
    encode_skippable_frame,
    get_declared_sha1,
)
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize

register_module_by_value(__name__)

ARCHIVE_BYTES = 16 << 20
MAX_RECORD_BYTES = 1 << 30
# Archive file extensions: the conventional one, and the one Spark's text writer produces.
STREAMED_SUFFIXES = (".zst", ".txt")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes the response and the rest become revisits. Each archive holds about ``archive_bytes``
    before compression. Files keep the names Spark's text writer gives them; readers detect the
    format from the content.

    Null HTML is written as an empty payload, and long HTML is not truncated. A null ID is omitted
    from the header and sorts lowest; ID ties are broken by URL, and duplicate rows become revisits
    too. A missing URL is written as ``about:blank``, and control characters are escaped. Empty
    input gives no records, and extra columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        F.sha2(payload, 256).alias("content"),
        payload.alias("payload"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with stepwise(pages.sparkSession, "archives") as scratch:
        dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes)
        visits = materialize(
            dedup_candidates.select("page", "content").distinct(), scratch
        )
        originals = visits.groupBy("content").agg(
            F.max("page").alias("original"), F.count("*").alias("visits")
        )
        page_originals = skew_aware_left_join(
            visits, originals, ["content"], weight="visits", spread="page"
        )
        occurrence = F.row_number().over(
            Window.partitionBy("page", "content").orderBy("content")
        )
        archives = (
            captures.withColumn("repeat", occurrence)
            .join(page_originals.drop("visits"), ["page", "content"], "left")
            .mapInArrow(
                partial(_encode_archive_batches, date, archive_bytes), "archive binary"
            )
        )
        writer = archives.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\n"
        )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all WARC records under ``path``. Each archive is read by one task, with no shuffle.

    Files named ``*.zst`` or ``*.txt`` are streamed in batches of frames and can be any size. Other
    files are loaded fully into memory, which Spark limits to 2 GB.

    Returns ``archive``, the frame's ``offset``, ``record_id``, ``record_type``, all ``headers``,
    ``page_id``, ``url``, the ``payload`` and its base32 SHA-1 ``payload_digest``. Revisits have a
    null payload and the digest declared in their header.

    The dictionary may be uncompressed, compressed or absent; other skippable frames are ignored.
    A frame that is truncated, oversized or corrupt, or has invalid headers, length or digests,
    yields a row with only its location and the ``error``. Subsequent records are still read.
    """
    records = _read_file_chunks(spark, path).mapInArrow(
        partial(_read_record_batches, max_record_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    headers = F.col("headers")
    return records.withColumns(
        {
            "page_id": headers["page-id"].try_cast("long"),
            "url": headers["warc-target-uri"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of ``read_archives`` output, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, the page that a
    revisit ``refers_to``, ``url``, ``archive``, ``offset`` and ``error``. A revisit gets an error
    and a null size if no response in ``records`` matches its declared record ID and digest.
    """
    is_revisit = F.col("record_type") == "revisit"
    target = F.when(is_revisit, F.col("headers")["warc-refers-to"])
    index = materialize(
        records.withColumns(
            {"size": F.length("payload").cast("long"), "target": target}
        ).drop("headers", "payload")
    )
    join_keys = ["target", "payload_digest"]
    response = F.when(~is_revisit, F.struct("page_id", "size"))
    responses = (
        index.groupBy(
            F.coalesce("target", "record_id").alias("target"), "payload_digest"
        )
        .agg(
            F.max(response).alias("response"), F.count_if(is_revisit).alias("revisits")
        )
        .where(F.col("revisits") > 0)
    )
    unresolved_error = F.when(
        is_revisit & F.col("response").isNull(), "revisited record is missing"
    )
    return skew_aware_left_join(
        index, responses, join_keys, weight="revisits", spread="offset"
    ).select(
        "page_id",
        F.coalesce("response.size", "size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        "url",
        "archive",
        "offset",
        F.coalesce("error", unresolved_error).alias("error"),
    )


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as consecutive ``content`` rows, delimited by the frame magic number.

    Spark's text reader preserves raw bytes and uses the magic number as its line separator.
    Hadoop's PassthroughCodec stops it from decompressing a file or splitting it across tasks.
    """
    # Shaded Hadoop builds rename the codec's config key, so read the key from the class.
    codec = getattr(spark._jvm, "org.apache.hadoop.io.compress.PassthroughCodec")
    file_name = F.col("_metadata.file_name")
    file_columns = [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
    ]
    whole_files = spark.read.format("binaryFile").load(path)
    streamed_dfs = []
    for suffix in STREAMED_SUFFIXES:
        options = {
            "io.compression.codecs": codec.CLASSNAME,
            codec.OPT_EXTENSION: suffix,
        }
        reader = spark.read.options(**options, encoding="latin1")
        lines = reader.text(path, lineSep=FRAME_MAGIC.decode("latin1"))
        content = F.col("value").cast("binary")
        streamed_dfs.append(
            lines.where(file_name.endswith(suffix)).select(*file_columns, content)
        )
        whole_files = whole_files.where(~file_name.endswith(suffix))
    return reduce(
        DataFrame.union, streamed_dfs, whole_files.select(*file_columns, "content")
    )


def _reassemble_chunks(chunk_rows: Iterable[dict], size: int) -> Iterator[bytes]:
    """Yield a file's bytes with the magic number delimiters restored.

    The file ``size`` is the only way to tell whether a magic number follows the last chunk.
    """
    for row in chunk_rows:
        chunk = (row["content"] + FRAME_MAGIC)[:size]
        size -= len(chunk)
        yield chunk


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch as soon as it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _encode_archive_batches(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # The text writer appends a newline to each row, which becomes this trailing frame's content.
    trailer = encode_skippable_frame(SKIPPABLE_MAGICS[0], b"\n")[:-1]
    records = (
        _encode_page_record(date, **row)
        for batch in batches
        for row in batch.to_pylist()
    )
    for archive_records in _batch_by_size(records, len, archive_bytes):
        yield pa.record_batch({"archive": [encode_archive(archive_records) + trailer]})


def _encode_page_record(
    date: str,
    page: dict,
    content: str,
    payload: bytes,
    repeat: int,
    original: dict | None,
) -> bytes:
    def build_record_id(page_key: dict, occurrence: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((*page_key.values(), content, date, occurrence))).urn}>"

    def build_target_uri(page_key: dict) -> str:
        return quote(page_key["url"] or "about:blank", safe=punctuation)

    is_revisit = original is not None and (page, repeat) != (original, 1)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page, repeat),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if not is_revisit:
        return encode_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = build_record_id(original, 1)
    fields["WARC-Refers-To-Target-URI"] = build_target_uri(original)
    return encode_record(fields, http_header)


def _read_record_batches(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_rows = (row for batch in batches for row in batch.to_pylist())
    rows = (
        {"archive": path, "offset": offset, **_record_columns(result)}
        for (path, size), file_rows in groupby(chunk_rows, itemgetter("path", "size"))
        for offset, result in decode_archive(
            _reassemble_chunks(file_rows, size), max_bytes
        )
    )
    for batch_rows in _batch_by_size(
        rows, lambda row: 1024 + len(row.get("payload", b"")), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(batch_rows, _RECORDS_SCHEMA)


def _record_columns(result: WarcRecord | Exception) -> dict:
    if isinstance(result, Exception):
        return {"error": str(result)}
    fields = result.fields
    digest = get_declared_sha1(result.fields, "warc-payload-digest")
    columns = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "headers": fields,
    }
    if fields["warc-type"] == "revisit":
        return columns | {"payload_digest": digest}
    return columns | {
        "payload": result.payload,
        "payload_digest": digest or base32_sha1(result.payload),
    }
