"""Encode and decode WARC records (ISO 28500) following the IIPC's "Zstandard Compression for WARC Files".

A file may start with a skippable frame containing an optionally compressed dictionary. Each record has its own
frame, so a corrupt record does not affect the others and a file can be read in independent splits.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for regular frames, skippable frames, and the skippable dictionary frame.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# From RFC 8878: the maximum frame header size, the content checksum flag, and the RLE block type.
FRAME_HEADER_BYTES = 18
CHECKSUM_FLAG = 0b100
RUN_LENGTH_BLOCK = 1
# Header fields required for all records, and additional required fields per record type.
MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "resource", "request", "conversion", "continuation"),
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
BLANK_LINE = b"\r\n\r\n"
# Feed the decoder small chunks, because a single chunk can expand 30,000-fold.
READ_BYTES = 4096


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed. The message gives the reason."""


class Frame(NamedTuple):
    """A frame's position in its file, with either its decompressed content or an error message."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


class Split(NamedTuple):
    """The frames starting in [`start`, `stop`). `dictionary` is the offset of an earlier dictionary frame, if any."""

    start: int
    stop: int
    dictionary: int | None = None


class Record(NamedTuple):
    """A parsed record: WARC headers keyed by lowercase name, an optional HTTP header section, and the payload."""

    headers: dict[str, str]
    http_head: bytes | None
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(("\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE))


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"wrong {name}")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("unknown version")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip()
        if not colon or not name or " " in name:
            raise CorruptRecordError("malformed header")
        if name in headers and name in MANDATORY_FIELDS:
            raise CorruptRecordError(f"repeated {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (*MANDATORY_FIELDS, *FIELDS_BY_TYPE.get(headers.get("warc-type"), ())):
        if not headers.get(name):
            raise CorruptRecordError(f"missing {name}")
    if not DATE.fullmatch(headers["warc-date"]):
        raise CorruptRecordError("malformed warc-date")
    return headers


def parse_record(content: bytes) -> Record:
    """Parse a frame's single record, validating its version, mandatory fields, length, terminator and digests."""
    raw_headers, _, rest = content.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(BLANK_LINE)
    if not rest.endswith(BLANK_LINE):
        raise CorruptRecordError("missing record end")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptRecordError("wrong content-length")
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head, _, payload = (
        block.partition(BLANK_LINE) if is_http else (None, None, block)
    )
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_head, payload)


def _decompress(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current file position and leave the position at the end of the frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        chunk = file.read(READ_BYTES)
        if not chunk:
            raise CorruptRecordError("truncated frame")
        try:
            content += decoder.decompress(chunk)
        except zstandard.ZstdError as error:
            raise CorruptRecordError("corrupt frame") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized frame")
    file.seek(file.tell() - len(decoder.unused_data))
    return bytes(content)


def _find_next_frame(file: BinaryIO, offset: int, size: int) -> int:
    """Return the position of the first frame magic number at or after `offset`, or `size` if there is none."""
    for start in range(offset, size, READ_BYTES):
        file.seek(start)
        if (
            match_pos := file.read(READ_BYTES + len(FRAME_MAGIC) - 1).find(FRAME_MAGIC)
        ) >= 0:
            return start + match_pos
    return size


def _read_frame_prefix(file: BinaryIO, offset: int) -> tuple[int, int]:
    """Read the magic number and length field at `offset`. The length is only meaningful for skippable frames."""
    file.seek(offset)
    return struct.unpack("<II", file.read(8).ljust(8, b"\0"))


def _find_frame_end(file: BinaryIO, offset: int, size: int) -> int | None:
    """Return the end of the frame at `offset` using only its headers, or None if there is no complete frame."""
    magic, skip_bytes = _read_frame_prefix(file, offset)
    if magic in SKIPPABLE_MAGICS:
        return end if (end := offset + 8 + skip_bytes) <= size else None
    file.seek(offset)
    header = file.read(FRAME_HEADER_BYTES).ljust(FRAME_HEADER_BYTES, b"\0")
    if not header.startswith(FRAME_MAGIC):
        return None
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while end < size and not is_last:
        file.seek(end)
        block_header = int.from_bytes(file.read(3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end += 3 + (1 if block_type == RUN_LENGTH_BLOCK else block_size)
    end += 4 if header[len(FRAME_MAGIC)] & CHECKSUM_FLAG else 0
    return end if is_last and end <= size else None


def compute_splits(file: BinaryIO, size: int, split_bytes: int) -> Iterator[Split]:
    """Yield frame-aligned splits of roughly `split_bytes` that cover the file.

    Boundaries are found by walking the block headers without decompressing. Scanning for the magic number is not
    enough, because it would also match frames of an archive nested in a record's payload.
    """
    split = Split(0, size)
    dictionary_offset = None
    min_boundary = 0
    offset, end = 0, _find_frame_end(file, 0, size)
    while offset < size:
        magic, _ = _read_frame_prefix(file, offset)
        if end and magic == DICTIONARY_MAGIC:
            dictionary_offset = offset
        elif (
            end
            and magic not in SKIPPABLE_MAGICS
            and offset >= max(split.start + split_bytes, min_boundary)
        ):
            yield split._replace(stop=offset)
            split = Split(offset, size, dictionary_offset)
        next_end = end and _find_frame_end(file, end, size)
        if next_end or end == size:
            offset, end = end, next_end
        else:
            # Only decoding can tell a truncated frame from a valid one followed by garbage, so don't split inside it.
            min_boundary = max(min_boundary, end or 0)
            offset = _find_next_frame(file, offset + 1, size)
            end = _find_frame_end(file, offset, size)
    yield split


def read_frames(
    file: BinaryIO, size: int, max_bytes: int, split: Split | None = None
) -> Iterator[Frame]:
    """Yield the record frames of a seekable file of `size` bytes, or of one split, resuming after corrupt frames."""
    decompressor, (offset, stop, dict_offset) = (
        zstandard.ZstdDecompressor(),
        split or Split(0, size),
    )
    if dict_offset is not None:
        # A corrupt dictionary is reported only once, by the split that contains it.
        with suppress(CorruptRecordError):
            decompressor = _load_dictionary_decompressor(
                file, _read_frame_prefix(file, dict_offset)[1], max_bytes
            )
    while offset < stop:
        magic, skip_bytes = _read_frame_prefix(file, offset)
        try:
            if magic not in SKIPPABLE_MAGICS:
                file.seek(offset)
                content, end = _decompress(file, decompressor, max_bytes), file.tell()
                yield Frame(offset, end - offset, content)
            elif (end := offset + 8 + skip_bytes) > size:
                raise CorruptRecordError("truncated frame")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary_decompressor(
                    file, skip_bytes, max_bytes
                )
        except CorruptRecordError as error:
            end = _find_next_frame(
                file, offset + (9 if magic == DICTIONARY_MAGIC else 1), size
            )
            yield Frame(offset, end - offset, None, str(error))
        offset = end


def _load_dictionary_decompressor(
    file: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    start = file.tell()
    if length > max_bytes:
        raise CorruptRecordError("oversized frame")
    dictionary = file.read(length)
    if dictionary.startswith(FRAME_MAGIC):
        file.seek(start)
        dictionary = _decompress(file, zstandard.ZstdDecompressor(), max_bytes)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise CorruptRecordError("corrupt dictionary") from error
