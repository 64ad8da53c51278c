"""Main text of web pages, without menus, notices, adverts, forms, footers and reader comments.

A page is split into blocks, and a small recurrent network that has read
practice pages decides on each.  See ``html_blocks``, ``practice_pages`` and
``block_reader``.  The network is trained once in the driver program, which
takes about half a minute at any size of the table.

A null or empty page, and one without main text, gives an empty text.  Repeated
pages give a text each.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from csvtide.llm import block_reader
from csvtide.llm.html_blocks import split_page
from csvtide.llm.rows import find_package

PAGES_AT_ONCE = 256


def main_text(spark: SparkSession, html: str) -> Column:
    """The main blocks of the page in column ``html``, in page order, with an empty line between."""
    find_package(spark)
    weights = block_reader.train()

    def extract(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(pages), PAGES_AT_ONCE):
            split = [split_page(page) for page in pages.slice(start, PAGES_AT_ONCE).to_pylist()]
            texts += map("\n\n".join, block_reader.main_blocks(weights, split))
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(html)
