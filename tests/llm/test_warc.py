import base64
import hashlib
import io
import random
import struct
from collections import Counter
from itertools import accumulate, islice, repeat

import pytest
import zstandard

from docklens.llm.warc import read_archives, resolve_revisits, write_archives
from docklens.llm.warc_format import (
    WarcRecord,
    decode_archive,
    encode_record,
    encode_skippable_frame,
)
from docklens.session import scoped_settings
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "error",
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes = b"made up", **changes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:a>",
        "WARC-Date": "2025-04-07",
    }
    return encode_record(
        headers | {name.replace("_", "-"): v for name, v in changes.items()}, block
    )


def decode_payloads_or_errors(data: bytes, max_bytes: int = 1 << 20) -> list:
    """Return each frame's payload or error, asserting that byte-by-byte decoding matches."""
    single_chunk, byte_by_byte = (
        {
            offset: result.payload if isinstance(result, WarcRecord) else str(result)
            for offset, result in decode_archive(chunks, max_bytes)
        }
        for chunks in ([data], [data[i : i + 1] for i in range(len(data))])
    )
    assert single_chunk == byte_by_byte
    return list(single_chunk.values())


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    # The second URL is a synthetic WARC header injection attempt.
    urls = [None, "http://a.test/é x\r\nWARC-Type: revisit", "http://b.test/"]
    rows = [
        (page_id, urls[(page_id or 0) % 3], html) for page_id, html in edge_case_rows()
    ]
    rows += [
        (100 + n, "http://c.test/", "\r\n\r\nWARC/1.1\r\n\r\n") for n in range(150)
    ]
    path = str(tmp_path / "archives")
    write_archives(
        documents(spark, rows, PAGES_SCHEMA),
        path,
        min_revisit_bytes,
        archive_bytes=20_000,
    )

    expected, page_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        payload = (html or "").encode()
        is_revisit = payload in page_id_by_payload and len(payload) >= min_revisit_bytes
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        expected[page_id, len(payload), sha1(payload), *type_and_ref, None] += 1
    records_df = read_archives(spark, path)
    assert collect_multiset(resolve_revisits(records_df), *COLUMNS) == expected
    assert {row.payload for row in records_df.collect()} == {None, *page_id_by_payload}
    assert len(collect_multiset(records_df, "archive")) > 1


def test_archives_are_readable_by_zstandard_stream_reader(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}", f"<html>{generate_text(n, 150)}</html>")
        for n in range(300)
    ]
    write_archives(documents(spark, rows, PAGES_SCHEMA), str(tmp_path / "archives"))
    decompressed = b""
    for path in (tmp_path / "archives").glob("part-*"):
        data = path.read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(data), read_across_frames=True
        )
        decompressed += stream.read()
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    assert all(html.encode() in decompressed for *_, html in rows)


def test_loads_uncompressed_dictionary_and_ignores_other_skippable_frames():
    records = [record(generate_text(n, 50).encode()) for n in range(100)]
    dictionary = zstandard.train_dictionary(2048, records, k=50, d=8)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(records[0])
    dictionary_frame = encode_skippable_frame(0x184D2A5D, dictionary.as_bytes())
    skippable_frame = encode_skippable_frame(0x184D2A51, b"x")
    assert (
        decode_payloads_or_errors(dictionary_frame + frame + skippable_frame + frame)
        == [generate_text(0, 50).encode()] * 2
    )
    assert "ictionary" in decode_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    "content, error",
    [
        # Each record is corrupted on purpose.
        (record().replace(b"WARC/1.1", b"WARC/9.9"), "unknown version"),
        (record().replace(b"WARC-Type:", b"WARC Type"), "header line is no field"),
        (record(WARC_Record_ID=None), "warc-record-id is missing"),
        (record(WARC_Date="yesterday"), "warc-date is no date"),
        (record().replace(b"Length: 7", b"Length: 8"), "content-length does not match"),
        (record()[:-2], "content-length does not match"),
        (record() + record(), "content-length does not match"),
        (
            record(WARC_Block_Digest=f"sha1:{sha1(b'x')}"),
            "warc-block-digest does not match",
        ),
        (
            record(WARC_Payload_Digest=f"sha1:{'0' * 40}"),
            "warc-payload-digest does not match",
        ),
        (record(bytes(2 << 20)), "frame holds more than 1048576 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_decoding(content, error):
    archive = zstandard.compress(content) + zstandard.compress(record())
    assert decode_payloads_or_errors(archive) == [error, b"made up"]


def test_corruption_at_any_offset_does_not_affect_adjacent_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    for i in range(1, len(frame)):
        assert (
            decode_payloads_or_errors(frame + frame[:i])[0]
            == b"made up"
            != decode_payloads_or_errors(frame + frame[:i])[1]
        )
        corrupted = frame[:i] + bytes([frame[i] ^ 0x55]) + frame[i + 1 :]
        decoded = decode_payloads_or_errors(frame + corrupted + frame)
        assert decoded[0] == decoded[-1] == b"made up" and len(decoded) >= 3


def test_records_are_decoded_lazily():
    frame = zstandard.compress(record())
    decoded = islice(decode_archive(repeat(frame), 1 << 20), 3)
    assert [offset for offset, _ in decoded] == [0, len(frame), 2 * len(frame)]


def test_invalid_frame_size_does_not_buffer_entire_archive():
    # A synthetic skippable frame that declares a size of 4 GiB.
    chunks = iter(
        [
            struct.pack("<II", 0x184D2A50, 2**32 - 1),
            *[zstandard.compress(record())] * 99,
        ]
    )
    (_, error), (_, next_record) = islice(decode_archive(chunks, 1 << 20), 2)
    assert "more than" in str(error) and next_record.payload == b"made up"
    assert len(list(chunks)) == 98


def test_streams_multi_split_archive_with_dictionary_and_offsets(spark, tmp_path):
    # Random bytes are stored uncompressed, so the embedded magic numbers appear inside the frames.
    random_bytes = random.Random(0).randbytes
    payloads = [generate_text(n, 50).encode() for n in range(200)]
    dictionary = zstandard.train_dictionary(
        2048, list(map(record, payloads)), k=50, d=8
    )
    payloads += [
        random_bytes(9000) + zstandard.FRAME_HEADER * n + random_bytes(9000)
        for n in range(1, 9)
    ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    frames = [
        encode_skippable_frame(0x184D2A5D, zstandard.compress(dictionary.as_bytes()))
    ]
    frames += [compressor.compress(record(payload)) for payload in payloads]
    data = b"".join(frames) + zstandard.FRAME_HEADER
    assert data.count(zstandard.FRAME_HEADER) > len(frames) + 1
    for name in ("one.warc.zst", "two words.warc.zst", "three.txt"):
        (tmp_path / name).write_bytes(data)
    (tmp_path / "empty.warc.zst").touch()
    (tmp_path / "unnamed").write_bytes(zstandard.compress(record()))

    *offsets, end_offset = accumulate(map(len, frames))
    expected_per_archive = [
        *zip(offsets, payloads, repeat(None)),
        (end_offset, None, "truncated frame"),
    ]
    size_limit_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    ]
    with scoped_settings(spark, dict.fromkeys(size_limit_keys, "10000")):
        actual = collect_multiset(
            read_archives(spark, str(tmp_path)), "offset", "payload", "error"
        )
    assert actual == Counter([*expected_per_archive * 3, (0, b"made up", None)])


def test_orphan_revisit_is_reported_as_error(spark, tmp_path):
    orphan_revisit = record(
        b"", WARC_Type="revisit", WARC_Refers_To="<urn:gone>", Page_ID=3
    )
    (tmp_path / "lone.warc.zst").write_bytes(
        zstandard.compress(orphan_revisit) + b"trailing junk"
    )
    actual = collect_multiset(
        resolve_revisits(read_archives(spark, str(tmp_path))), "page_id", "error"
    )
    assert actual == Counter(
        [(3, "revisited record is missing"), (None, "no frame starts here")]
    )


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
