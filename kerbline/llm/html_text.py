"""Extract the visible text of web pages, formatted as in a text-based browser.

No boilerplate removal is applied: the output contains all visible text and nothing else.
Paragraphs and headings are separated by a blank line and other blocks by a line break. List items
get a bullet or number and a hanging indent, and table cells are padded into aligned columns.

Scripts, templates, comments, closed dialogs and details, and elements with ``hidden``,
``display: none`` or ``visibility: hidden`` are excluded. Only inline styles and embedded CSS rules
with a single tag, class or ID selector are applied. Pages are rendered within their input
partitions, with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import Columns, apply_text_udf, set_default_arrow_batch_size
from kerbline.llm.html_layout import Layout
from kerbline.llm.html_tree import Document


def render_html(html: Column) -> Column:
    """Return a struct column with each page's ``title`` and visible ``text``."""
    return apply_text_udf(html, _render_batch, "title string, text string")


def render_pages(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted ``title`` and ``text``.

    Both are empty for a null or empty page. Pages are rendered in full regardless of length or
    malformed markup; if there are multiple titles, the first is used. Other columns, nulls and
    duplicate rows are preserved, but existing ``title`` and ``text`` columns are overwritten.
    Empty input produces empty output.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    rendered_df = pages.withColumn("html", render_html(F.col("html")))
    fields = {name: F.col("html")[name] for name in ("title", "text")}
    return rendered_df.withColumns(fields).drop("html")


def _render_batch(pages: pa.Array) -> Columns:
    columns = {"title": [], "text": []}
    for document in map(Document, pages.to_pylist()):
        columns["title"].append(document.title)
        columns["text"].append(Layout(document).text())
    return columns
