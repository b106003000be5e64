"""The main text of web pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from .block_labeller import trained, vectors
from .common import by_batch
from .html_blocks import read_blocks


def extract(pages: DataFrame) -> DataFrame:
    """Extract the article of every page, without menus, notices, adverts, forms or comments.

    Returns one row per input row: ``page_id, url, text, n_chars``.  The
    text's blocks stand in page order with an empty line between them; a
    page without an article, or with NULL as ``html``, gives empty text.
    Columns other than ``page_id, url, html`` are ignored.

    The labeller is trained once on the driver, in about 30 seconds, and
    goes with the tasks; it is about 150 kB whatever the number of pages.
    """
    labeller = trained()
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def make(batch: pa.RecordBatch) -> dict:
        texts, html = [], batch["html"].to_pylist()
        for i in range(0, len(html), 500):
            blocks = [read_blocks(h or "") for h in html[i : i + 500]]
            for own, main in zip(blocks, labeller.is_main([vectors(b) for b in blocks])):
                texts.append("\n\n".join(b.text for b, kept in zip(own, main) if kept))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))}

    return pages.selectExpr(
        "cast(page_id as bigint) page_id", "cast(url as string) url", "cast(html as string) html"
    ).mapInArrow(by_batch(make, schema), "page_id long, url string, text string, n_chars long")
