"""Parallel reader for the elements of a single large JSON array, such as a published map's features.

Minified JSON has no line breaks to split on, and a byte alone does not show whether it is inside a string. The file
is therefore read in byte ranges, in two passes. The first pass computes each range's change in nesting depth for both
possible initial states: inside and outside a string. Cumulative sums over these results give each range's actual
parser state. In the second pass, each range yields the elements that start in it, reading past its end only to finish
the last one. No heuristics are used, so strings and nested values are never mistaken for array elements.
"""

import json
import math
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthgrid.scratch import materialize
from hearthgrid.sources.folders import Folder
from hearthgrid.sources.named_files import resolve_file_system

# Ranges are sized to give one per core, clamped to these limits.
LEAST_RANGE_BYTES = 256 * 1024
MOST_RANGE_BYTES = 16 * 1024 * 1024
# Chunk size for reads beyond either end of a range.
PEEK_BYTES = 16 * 1024

_JSON_WHITESPACE = b" \t\r\n"
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"{}[],'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)
# Elements are nested two levels deep: inside the top-level object and inside one of its values.
_ELEMENT_DEPTH = 2


class MalformedJsonError(ValueError):
    """Raised when a file is truncated or is not a single JSON object containing the expected array."""


class _Block:
    """A byte range of a file, with the offsets of its brackets, commas and unescaped quotes."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.start = start
        self.data = file.read_at(size, start)
        masked_data = (
            b"_" + self.data[1:]
            if _count_preceding_backslashes(file, start) % 2
            else self.data
        )
        byte_values = np.frombuffer(
            masked_data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        self._places = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
        self._marks = byte_values[self._places]
        self._is_quote = self._marks == ord('"')
        self.quotes = int(self._is_quote.sum())

    def structure(
        self, in_string: bool, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the file offset, byte value and resulting depth of each bracket and comma outside strings."""
        is_outside = (
            np.logical_xor.accumulate(self._is_quote) == in_string
        ) & ~self._is_quote
        tokens = self._marks[is_outside]
        return (
            self.start + self._places[is_outside],
            tokens,
            depth + _DEPTH_DELTA[tokens].cumsum(dtype=np.int32),
        )


def _count_preceding_backslashes(file: pa.NativeFile, offset: int) -> int:
    start = offset
    while start > 0:
        size = min(PEEK_BYTES, start)
        start -= size
        if stripped_chunk := file.read_at(size, start).rstrip(b"\\"):
            return offset - start - len(stripped_chunk)
    return offset


def _read_preceding_key(file: pa.NativeFile, offset: int) -> str | None:
    """Return the object key whose value starts at `offset`, or None if there is none."""
    lookback = 0
    while lookback < offset:
        lookback = min(2 * lookback + PEEK_BYTES, offset)
        text = file.read_at(lookback, offset - lookback).rstrip(_JSON_WHITESPACE + b":")
        if text and not text.endswith(b'"'):
            return None
        if (key_start := text[:-1].replace(b'\\"', b"__").rfind(b'"')) > 0:
            return json.loads(text[key_start:])
    return None


def _find_separators(block: _Block, in_string: bool, depth: int) -> list[np.ndarray]:
    """Return the offsets of each top-level value's opening bracket and the commas between its direct children.

    The first entry is for the value that started before the block, if any.
    """
    offsets, tokens, depths = block.structure(in_string, depth)
    is_separator = (depths == _ELEMENT_DEPTH) & (_DEPTH_DELTA[tokens] >= 0)
    return np.split(
        offsets[is_separator], np.flatnonzero(_DEPTH_DELTA[tokens[is_separator]])
    )


def _scan_range(file: pa.NativeFile, span: SimpleNamespace) -> Iterator[dict]:
    block = _Block(file, span.start, span.size)
    cases = []
    for in_string in (False, True):
        _, tokens, depths = block.structure(in_string, 0)
        min_depth = depths.min(initial=0)
        comma_count = np.count_nonzero((depths == min_depth) & (tokens == ord(",")))
        cases.append(
            {
                "rise": _DEPTH_DELTA[tokens].sum(),
                "lowest": min_depth,
                "commas": comma_count,
            }
        )
    yield {"quotes": block.quotes, "cases": cases}


def _locate_array_separators(
    file: pa.NativeFile, span: SimpleNamespace, key: str
) -> Iterator[dict]:
    """Identify the target array's separators in a range. A range entirely within one top-level value is not read."""
    if (min_depth := span.depth + span.lowest) >= _ELEMENT_DEPTH:
        inherited = span.commas if min_depth == _ELEMENT_DEPTH else 0
        yield {"inherited": inherited, "own": 0, "arrays": 0, "objects": 0, "strays": 0}
        return
    block = _Block(file, span.start, span.size)
    inherited, *separator_groups = _find_separators(block, span.in_string, span.depth)
    arrays = [
        offsets
        for offsets in separator_groups
        if block.data[offsets[0] - span.start] == ord("[")
        and _read_preceding_key(file, int(offsets[0])) == key
    ]
    offsets, tokens, depths = block.structure(span.in_string, span.depth)
    is_outermost = (depths == 0) | ((depths == 1) & (_DEPTH_DELTA[tokens] > 0))
    boundaries = [
        *[0] * (span.depth == 0),
        *(offsets - span.start + (depths == 0))[is_outermost],
        span.size,
    ]
    extra_data = b"".join(
        block.data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    extra_data = extra_data.removeprefix(BOM_UTF8[span.start :][: span.size]).strip(
        _JSON_WHITESPACE
    )
    yield {
        "inherited": len(inherited),
        "own": sum(map(len, arrays)),
        "opens_at": arrays[0][0] if arrays else None,
        "ends_in_array": (
            bool(arrays) and arrays[-1] is separator_groups[-1]
            if separator_groups
            else None
        ),
        "arrays": len(arrays),
        "objects": np.count_nonzero(tokens[is_outermost] == ord("}")),
        "strays": len(extra_data) + np.count_nonzero(tokens[depths <= 0] != ord("}")),
    }


def _read_range_elements(file: pa.NativeFile, span: SimpleNamespace) -> Iterator[dict]:
    block = _Block(file, span.start, span.size)
    in_string = span.in_string
    depth = span.depth
    inherited, *separator_groups = _find_separators(block, in_string, depth)
    separators = next(
        (offsets for offsets in separator_groups if offsets[0] == span.opens_at),
        inherited,
    )

    buffer = bytearray()
    while block.data:
        buffer += block.data
        offsets, tokens, depths = block.structure(in_string, depth)
        is_element_end = (depths < _ELEMENT_DEPTH) | (
            (depths == _ELEMENT_DEPTH) & (tokens == ord(","))
        )
        if len(ends := offsets[is_element_end & (offsets > separators[-1])]):
            break
        in_string = in_string ^ (block.quotes % 2 == 1)
        depth = depths[-1] if len(depths) else depth
        block = _Block(file, span.start + len(buffer), PEEK_BYTES)

    for index, (start, end) in enumerate(
        pairwise(np.append(separators, ends[0]) - span.start), span.first_number
    ):
        if text := buffer[start + 1 : end].strip(_JSON_WHITESPACE):
            yield {"element_no": index, "json": text.decode()}
        elif (buffer[start], buffer[end]) != tuple(b"[]"):
            raise MalformedJsonError(
                f"{span.file_path} lacks a value before byte {span.start + end}"
            )


def _flat_map_ranges(
    ranges_df: DataFrame, func: Callable[..., Iterable[dict]], ddl: str, *args: str
) -> DataFrame:
    """Apply `func` to each range and return the rows it yields (with schema `ddl`) alongside the range's columns."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, span in enumerate(batch.to_pylist()):
                file_system, path = resolve_file_system(span["file_path"])
                with file_system.open_input_file(path) as file:
                    result = pa.RecordBatch.from_pylist(
                        list(func(file, SimpleNamespace(**span), *args)), arrow_schema
                    )
                inputs = batch.take(np.full(len(result), index))
                yield pa.record_batch(
                    [*inputs.columns, *result.columns],
                    [*inputs.column_names, *arrow_schema.names],
                )

    return ranges_df.mapInArrow(
        read_partition, StructType([*ranges_df.schema, *schema]).toNullable()
    )


def _with_parser_states(ranges_df: DataFrame, key: str) -> DataFrame:
    """Add each range's initial parser state, first element index (`first_number`) and element `count`."""
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned_df = (
        _flat_map_ranges(
            ranges_df,
            _scan_range,
            "quotes bigint, cases array<struct<rise: int, lowest: int, commas: bigint>>",
        )
        .withColumn("in_string", zeroifnull(F.sum("quotes").over(preceding)) % 2 == 1)
        .withColumn("case", col("cases")[col("in_string").cast("int")])
        .select(*ranges_df.columns, "quotes", "in_string", "case.*")
        .withColumn("depth", zeroifnull(F.sum("rise").over(preceding)))
    )
    ddl = "inherited bigint, own bigint, opens_at bigint, ends_in_array boolean, arrays int, objects int, strays int"
    inherited = when(
        last("ends_in_array", ignorenulls=True).over(preceding), col("inherited")
    ).otherwise(0)
    counts_df = _flat_map_ranges(
        scanned_df, _locate_array_separators, ddl, key
    ).withColumn("count", inherited + col("own"))
    return materialize(
        counts_df.withColumn("first_number", zeroifnull(F.sum("count").over(preceding)))
    )


def read_array_elements(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read the array under a top-level `key` as rows of `file_path`, zero-based `element_no` and `json` text.

    `path` is a UTF-8 file, a folder of such files or a glob. Memory use is bounded by one range plus the largest
    element. Raises MalformedJsonError before reading any element if a file is truncated, has trailing data after its
    object, or does not contain exactly one such array.
    """
    file_sizes = Folder(spark, path).file_sizes()
    bytes_per_core = math.ceil(
        sum(file_sizes.values()) / spark.sparkContext.defaultParallelism
    )
    size = min(max(bytes_per_core, LEAST_RANGE_BYTES), MOST_RANGE_BYTES)
    num_partitions = max(
        math.ceil(sum(file_sizes.values()) / max(size, LEAST_RANGE_BYTES)), 1
    )
    files = {
        "file_path": pa.array(list(file_sizes), pa.string()),
        "length": pa.array(list(file_sizes.values()), pa.int64()),
    }

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(num_partitions, "file_path", "start")

    start = expr(f"explode(sequence(0L, greatest(length - 1, 0), {size}L))")
    offsets_df = spark.createDataFrame(pa.table(files)).withColumn("start", start)
    ranges_df = offsets_df.selectExpr(
        "file_path", "start", f"least(length - start, {size}) AS size"
    )
    states_df = _with_parser_states(repartition_ranges(ranges_df), key)

    is_valid = "sum(rise) = 0 AND sum(quotes) % 2 = 0 AND sum(objects) = 1 AND sum(strays) = 0 AND sum(arrays) = 1"
    if (
        invalid := states_df.groupBy("file_path")
        .agg(expr(is_valid).alias("is_whole"))
        .where("NOT is_whole")
        .first()
    ):
        raise MalformedJsonError(
            f"{invalid.file_path} is cut off, or is not one JSON object with an array of {key}"
        )
    elements_df = _flat_map_ranges(
        repartition_ranges(states_df.where("count > 0")),
        _read_range_elements,
        "element_no bigint, json string",
    )
    return elements_df.select("file_path", "element_no", "json")
