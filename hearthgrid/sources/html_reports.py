"""HTML table reports, with one listing per line so that Spark can write and read them in parallel.

Rows are rendered and sorted across all executors and written to the scratch directory as part files. Only the final
merge runs as a single task per report. It concatenates the part files, holding one line in memory at a time.
"""

import io
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    format_string,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from hearthgrid.functions.text import html_escaped
from hearthgrid.scratch import new_scratch_path
from hearthgrid.sources.named_files import (
    AtomicFilePublisher,
    resolve_file_system,
    publishing,
)

_HTML_HEADER = """<!DOCTYPE html>
<html><head><meta charset="utf-8"><title>Homes</title></head><body><table>
<thead><tr>{}</tr></thead><tbody>
"""
_HTML_FOOTER = "</tbody></table></body></html>\n"
_POSITION_CELL = b'<td class="position">'


@cache
def _render_cell(name: str) -> Column:
    content = lit("") if name == "position" else html_escaped(col(name).cast("string"))
    if name == "link":
        anchor = format_string('<a href="%1$s" target="_blank">%1$s</a>', content)
        content = when(isnull(name), "").otherwise(anchor)
    return concat(lit(f'<td class="{name}">'), content, lit("</td>"))


def render_table_cells(columns: Sequence[str]) -> Column:
    """Render a listing's columns as escaped HTML cells. The `link` column becomes a hyperlink.

    The `position` cell is left empty and filled with the row number when the file is assembled.
    """
    return concat(*map(_render_cell, columns))


def _iter_part_file_lines(folder_uri: str) -> Iterator[bytes]:
    file_system, folder = resolve_file_system(folder_uri)
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    part_paths = [
        entry.path for entry in entries if entry.base_name.startswith("part-")
    ]
    # Sort by length first, because part numbers exceed their zero padding in very large jobs.
    for path in sorted(part_paths, key=lambda path: (len(path), path)):
        with file_system.open_input_stream(path) as stream:
            yield from io.BufferedReader(stream)


def _assemble_html_file(
    publisher: AtomicFilePublisher,
    file_path: str,
    columns: Sequence[str],
    parts_uri: str,
) -> None:
    with publisher.open(file_path) as out:
        out.write(
            _HTML_HEADER.format(
                "".join(f"<th>{name}</th>" for name in columns)
            ).encode()
        )
        for position, line in enumerate(_iter_part_file_lines(parts_uri), 1):
            numbered_line = line.replace(
                _POSITION_CELL, b"%s%d" % (_POSITION_CELL, position), 1
            )
            out.write(
                numbered_line.replace(b"<tr", b'<tr data-position="%d"' % position, 1)
            )
        out.write(_HTML_FOOTER.encode())


def write_html_tables(
    df: DataFrame,
    root: str,
    headers: Mapping[str, Sequence[str]],
    order: Sequence[Column],
) -> None:
    """Write rows (file_path, listing_id, cells) sorted by `order`. Each `headers` path gets a file, even if empty."""
    spark = df.sparkSession
    parts_uri = new_scratch_path(spark, "report-parts")
    row_html = format_string(
        '<tr data-listing="%s">%s</tr>', html_escaped(col("listing_id")), "cells"
    )
    (
        df.withColumn("file_no", array_position(lit(list(headers)), col("file_path")))
        .orderBy("file_no", *order)
        .select("file_no", row_html.alias("line"))
        .write.partitionBy("file_no")
        .text(parts_uri, compression="none")
    )
    files = [
        (path, columns, f"{parts_uri}/file_no={i}")
        for i, (path, columns) in enumerate(headers.items(), 1)
    ]
    with publishing(spark, root) as publisher:
        spark.sparkContext.parallelize(files, len(files)).foreach(
            lambda file: _assemble_html_file(publisher, *file)
        )


def read_html_tables(
    spark: SparkSession, root: str, paths: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Read listings from published reports, returning file_path, position, listing_id and the HTML of `columns`."""
    lines_df = spark.read.text([f"{root}/{path}" for path in paths], lineSep="\n")
    return lines_df.filter(col("value").startswith("<tr data-position=")).select(
        substring_index("_metadata.file_path", "/", -2).alias("file_path"),
        regexp_extract("value", 'data-position="([0-9]+)"', 1)
        .cast("bigint")
        .alias("position"),
        regexp_extract("value", 'data-listing="([^"]*)"', 1).alias("listing_id"),
        *[
            regexp_extract("value", f'(?s)<td class="{name}">(.*?)</td>', 1).alias(name)
            for name in columns
        ],
    )
