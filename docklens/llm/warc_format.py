"""Encode and decode Zstandard WARC archives: a dictionary frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import zstandard

from docklens.session import register_module_by_value

register_module_by_value(__name__)

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the WARC dictionary.
FRAME_MAGIC = zstandard.FRAME_HEADER
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# ISO 28500 requirements for every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_DICTIONARY_BYTES = 16 << 10
_DICTIONARY_SAMPLES = 256
_DICTIONARY_SAMPLE_BYTES = 4 << 10


class MalformedWarcError(ValueError):
    """A frame or record does not conform to the format."""


@dataclass(frozen=True)
class WarcRecord:
    """Header fields keyed by lowercase name, and the content block without its HTTP header."""

    fields: dict[str, str]
    payload: bytes


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields that are None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def encode_archive(records: list[bytes]) -> bytes:
    """Compress each record, using a dictionary trained on a sample if there are enough records."""
    samples = [
        record[:_DICTIONARY_SAMPLE_BYTES] for record in records[:_DICTIONARY_SAMPLES]
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8, f=16
        )
        dictionary_frame = encode_skippable_frame(
            DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return dictionary_frame + b"".join(map(compressor.compress, records))


def decode_archive(
    chunks: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[int, WarcRecord | Exception]]:
    """Yield each frame's offset with its parsed record or decoding error.

    ``chunks`` may split the archive at any byte and are consumed lazily. If a frame cannot be
    decoded, reading resumes at the next magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    reader = _ByteStreamReader(chunks)
    while reader.has(1):
        try:
            frame = reader.peek(0, _read_frame_size(reader, max_bytes))
            if frame.startswith(FRAME_MAGIC):
                yield reader.offset, _parse_record(
                    _decompress_frame(decompressor, frame, max_bytes)
                )
            elif (
                not reader.offset
                and int.from_bytes(frame[:4], "little") == DICTIONARY_MAGIC
            ):
                decompressor = _build_dictionary_decompressor(
                    frame[_SKIPPABLE_HEADER_BYTES:], max_bytes
                )
            reader.skip(len(frame))
        except (MalformedWarcError, zstandard.ZstdError) as error:
            yield reader.offset, error
            reader.skip_to_next(FRAME_MAGIC)


class _ByteStreamReader:
    """A byte stream reader positioned at ``offset``. Chunks are buffered only on demand."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = iter(chunks)
        self._held = bytearray()

    def has(self, size: int) -> bool:
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def peek(self, start: int, end: int) -> bytes:
        """Return bytes ``[start:end]`` without consuming them, or fewer if the stream ends."""
        self.has(end)
        return bytes(memoryview(self._held)[start:end])

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next(self, marker: bytes) -> None:
        """Advance to the next occurrence of ``marker``, or to the end of the stream."""
        self.skip(1)
        while (position := self._held.find(marker)) < 0:
            self.skip(max(len(self._held) - len(marker) + 1, 0))
            if not self.has(len(marker)):
                position = len(self._held)
                break
        self.skip(position)


def _read_frame_size(reader: _ByteStreamReader, max_bytes: int) -> int:
    """Return the stored size of the next frame, computed from its frame and block headers."""
    header = reader.peek(0, _MAX_FRAME_HEADER_BYTES)
    if len(header) < _SKIPPABLE_HEADER_BYTES:
        raise MalformedWarcError("truncated frame")
    magic, size = struct.unpack_from(_SKIPPABLE_HEADER, header)
    if magic in SKIPPABLE_MAGICS:
        end = _SKIPPABLE_HEADER_BYTES + size
    elif header.startswith(FRAME_MAGIC):
        end = zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= max_bytes and reader.has(end):
            block_header = int.from_bytes(reader.peek(end, end + 3), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else size)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    else:
        raise MalformedWarcError("no frame starts here")
    if end > max_bytes:
        raise MalformedWarcError(f"frame holds more than {max_bytes} bytes")
    if not reader.has(end):
        raise MalformedWarcError("truncated frame")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise MalformedWarcError(f"frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dict_data=dictionary)


def _parse_record(content: bytes) -> WarcRecord | MalformedWarcError:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        return MalformedWarcError("unknown version")
    matches = [_FIELD.fullmatch(line) for line in lines]
    if not all(matches):
        return MalformedWarcError("header line is no field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    for name in MANDATORY_FIELDS:
        if not fields.get(name):
            return MalformedWarcError(f"{name} is missing")
    if not _DATE.fullmatch(fields["warc-date"]):
        return MalformedWarcError("warc-date is no date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        return MalformedWarcError("content-length does not match")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    digest_inputs = {"warc-block-digest": block}
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        digest_inputs["warc-payload-digest"] = payload
    for name, data in digest_inputs.items():
        declared_digest = get_declared_sha1(fields, name)
        if declared_digest and declared_digest != base32_sha1(data):
            return MalformedWarcError(f"{name} does not match")
    return WarcRecord(fields, payload)


def get_declared_sha1(fields: Mapping[str, str], name: str) -> str | None:
    """Return a digest field as uppercase base32, or None if it is missing or not SHA-1."""
    algorithm, _, value = fields.get(name, "").upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    is_hex = re.fullmatch("[0-9A-F]{40}", value)
    return base64.b32encode(bytes.fromhex(value)).decode() if is_hex else value
