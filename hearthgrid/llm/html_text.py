"""Extract the visible text from web pages, preserving its layout.

No boilerplate removal is applied, so visible menus and footers are kept. Pages are rendered one at a time
within Arrow batches, in a single pass without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hearthgrid.llm.html_layout import Layout
from hearthgrid.llm.html_tree import Page
from hearthgrid.llm.tables import read_table_parallel


def render_html(html: Column, **settings: float) -> Column:
    """Render a full HTML page to a struct of `title` and `text`. `settings` are passed to `Layout`.

    Blocks are separated by line breaks and paragraphs by blank lines. List items get a bullet or number and are
    indented by depth, table cells are aligned in columns, and preformatted text keeps its whitespace. Malformed HTML
    never raises an error. `text` is empty for null or empty input, and `title` is null if the page has no title.
    """

    @arrow_udf("title string, text string")
    def render(batch: pa.Array) -> pa.Array:
        pages = (
            Page((source.as_py() or b"").decode(errors="replace")) for source in batch
        )
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(
            [(page.title, Layout(page, **settings).text.encode()) for page in pages],
            result_type,
        )

    return render(html.cast("binary"))


def with_visible_text(pages_df: DataFrame) -> DataFrame:
    """Add `title` and `text` columns rendered from `html`, replacing any existing columns with those names.

    Rows are rendered independently, so duplicates are preserved and empty input produces empty output.
    """
    rendered = render_html(col("html"))
    return pages_df.withColumns({"title": rendered["title"], "text": rendered["text"]})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table and replace `html` with each page's title and visible text."""
    return with_visible_text(read_table_parallel(spark, data_dir, "pages")).drop("html")
