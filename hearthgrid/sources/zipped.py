"""Read and write page archives: ZIP files whose only member, named after the file, is a JSON array of records."""

import io
import json
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

# All exceptions that the ZIP reader and its codecs raise on corrupt or unsupported content.
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    lzma.LZMAError,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_JSON_WHITESPACE = " \t\r\n"

# LZMA's fast preset, with a dictionary large enough for a few pages, and the ZIP header that encodes these settings.
_LZMA = {
    "id": lzma.FILTER_LZMA1,
    "preset": 1,
    "dict_size": 1 << 18,
    "lc": 3,
    "lp": 0,
    "pb": 2,
}
_LZMA_HEADER = struct.pack(
    "<2BHBI",
    9,
    4,
    5,
    (_LZMA["pb"] * 5 + _LZMA["lp"]) * 9 + _LZMA["lc"],
    _LZMA["dict_size"],
)
_ZIP_VERSION = 63
# General purpose flags: end-of-stream marker, trailing data descriptor and UTF-8 file name.
_ZIP_FLAGS = 0x2 | 0x8 | 0x800
_DOS_EPOCH_DATE = 0x21
_ZIP64_SENTINEL = 0xFFFFFFFF


class Record(NamedTuple):
    """One record of a page, with its parsed fields and raw JSON text."""

    fields: dict
    text: str


class UnreadablePageError(ValueError):
    """Raised when a file is not a valid page archive. `status` is bad_zip, no_member or bad_json."""

    def __init__(self, status: str):
        super().__init__(status)
        self.status = status


def member_name(file_path: str) -> str:
    return posixpath.basename(file_path).removesuffix(".zip") + ".json"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_object_array(text: str) -> Iterator[Record]:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    position = 0
    expected = "["
    while (start := text.find("{", position)) >= 0:
        if text[position:start].strip(_JSON_WHITESPACE) != expected:
            raise ValueError(f"expected {expected} before the object at {start}")
        fields, position = decoder.raw_decode(text, start)
        expected = ","
        yield Record(fields, text[start:position])
    if re.sub(f"[{_JSON_WHITESPACE}]", "", text[position:]) != (
        "]" if position else "[]"
    ):
        raise ValueError(f"expected the end of the array at {position}")


def read_page(file_path: str, content: bytes) -> Iterator[Record]:
    """Yield an archive's records. Corrupt content raises UnreadablePageError, possibly after some are yielded."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            json_bytes = archive.read(member_name(file_path))
    except KeyError as error:
        raise UnreadablePageError("no_member") from error
    except _CORRUPT_ZIP_ERRORS as error:
        raise UnreadablePageError("bad_zip") from error
    try:
        yield from _parse_object_array(json_bytes.decode())
    except (ValueError, RecursionError) as error:
        raise UnreadablePageError("bad_json") from error


class _ZipMemberWriter:
    """A stream that compresses into an open file and tracks the CRC and sizes for the ZIP data descriptor."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressor = lzma.LZMACompressor(lzma.FORMAT_RAW, filters=[_LZMA])
        self.crc = self.size = self.packed_size = 0
        self._put(_LZMA_HEADER)

    def write(self, data: bytes) -> None:
        self.crc, self.size = zlib.crc32(data, self.crc), self.size + len(data)
        self._put(self._compressor.compress(data))

    def close(self) -> None:
        self._put(self._compressor.flush())

    def _put(self, compressed: bytes) -> None:
        if compressed:
            self._file.write(compressed)
            self.packed_size += len(compressed)


def _pack_entry_header(
    name: bytes,
    crc: int,
    size: int,
    compressed_size: int,
    directory_fields: bytes = b"",
) -> bytes:
    """Pack a member's local or central directory header fields, with its sizes in a ZIP64 extra field."""
    zip64_extra = struct.pack("<2H2Q", 1, 16, size, compressed_size)
    format_fields = struct.pack(
        "<5H", _ZIP_VERSION, _ZIP_FLAGS, zipfile.ZIP_LZMA, 0, _DOS_EPOCH_DATE
    )
    crc_and_sizes = struct.pack(
        "<3I2H", crc, _ZIP64_SENTINEL, _ZIP64_SENTINEL, len(name), len(zip64_extra)
    )
    return format_fields + crc_and_sizes + directory_fields + name + zip64_extra


def _pack_end_records(offset: int, length: int) -> bytes:
    """Pack the end of central directory records for a single-member ZIP whose directory starts at `offset`."""
    end_record = b"PK\5\6" + struct.pack(
        "<4H2IH", 0, 0, 1, 1, length, min(offset, _ZIP64_SENTINEL), 0
    )
    if offset < _ZIP64_SENTINEL:
        return end_record
    zip64_end_record = b"PK\6\6" + struct.pack(
        "<Q2H2I4Q", 44, _ZIP_VERSION, _ZIP_VERSION, 0, 0, 1, 1, length, offset
    )
    return (
        zip64_end_record
        + b"PK\6\7"
        + struct.pack("<IQI", 0, offset + length, 1)
        + end_record
    )


@contextmanager
def new_member(file: BinaryIO, file_path: str) -> Iterator[_ZipMemberWriter]:
    """Write a page archive to an open file, yielding the output stream for its JSON member.

    The ZIP framing is written manually because `zipfile` only offers LZMA's slow default (an 8 MB dictionary per page).
    """
    name = member_name(file_path).encode()
    header = b"PK\3\4" + _pack_entry_header(name, 0, 0, 0)
    file.write(header)
    writer = _ZipMemberWriter(file)
    yield writer
    writer.close()
    descriptor = b"PK\7\10" + struct.pack(
        "<I2Q", writer.crc, writer.packed_size, writer.size
    )
    entry = _pack_entry_header(
        name, writer.crc, writer.size, writer.packed_size, directory_fields=bytes(14)
    )
    directory = b"PK\1\2" + struct.pack("<H", _ZIP_VERSION) + entry
    file.write(
        descriptor
        + directory
        + _pack_end_records(
            len(header) + writer.packed_size + len(descriptor), len(directory)
        )
    )
