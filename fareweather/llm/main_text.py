"""Extract the main text of web pages, removing menus, ads, forms, comments and other boilerplate."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fareweather.frames import broadcast_if_small, extend, named
from fareweather.llm.content_model import Forest, fit_weights
from fareweather.llm.page_tree import PageTrees, NodeType
from fareweather.llm.texts import iter_text_blocks

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 500
MAX_TRAINING_BYTES = 8 << 20


def fit_content_model(
    pages_df: DataFrame,
    label_column: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> np.ndarray:
    """Train the content model on a sample of labelled pages and return its weights.

    ``label_column`` holds each page's ground-truth main text, with a blank line between blocks. If
    omitted, labels are derived from the markup of pages with an ``<article>`` tag. Pages are
    sampled by a hash of the HTML and label, up to ``max_pages`` distinct pages and ``max_bytes``.
    Pages with a null HTML or label are ignored; if none remain, the initial weights are returned.
    """
    label = col(label_column) if label_column else lit("")
    labelled_df = pages_df.select(
        col("html").cast("string"), label.alias("label")
    ).dropna()
    if not label_column:
        labelled_df = labelled_df.filter(col("html").rlike(r"(?i)<article\b"))
    keyed_df = extend(
        labelled_df,
        key="xxhash64(html, label)",
        size="octet_length(html) + octet_length(label)",
    )
    candidates_df = (
        keyed_df.select("key", "size").distinct().orderBy("key").limit(max_pages)
    )
    sizes_df = extend(candidates_df, total="sum(size) OVER (ORDER BY size, key)")
    sample_keys_df = broadcast_if_small(
        sizes_df.filter(f"total <= {max_bytes}").select("key"), max_pages
    )
    sample = sorted(keyed_df.join(sample_keys_df, "key", "semi").distinct().collect())

    forest = _parse_forest(page.html for page in sample)
    if label_column:
        label_blocks = [_split_blocks(page.label) for page in sample]
        is_content = [
            text in label_blocks[page] for page, text in zip(forest.pages, forest.texts)
        ]
    else:
        is_content = forest.regions()[1]
    return fit_weights(
        forest, np.array(is_content, bool) & (forest.shapes == NodeType.TEXT)
    )


def extract_main_text(pages_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return page_id, url and the main ``text`` for each (page_id, url, html) row.

    The text consists of the blocks with a content probability above 0.5, in page order and
    separated by blank lines. Character references are decoded, and whitespace within a block is
    collapsed to single spaces. No shuffle is required.

    The full HTML is parsed, even if long, deeply nested or malformed. Null HTML and pages without
    content produce an empty string. Duplicate rows and null ids or URLs are preserved, other
    columns are ignored, and empty input produces an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "html"):
            texts = pa.array(
                extract_main_text_batch(block["html"].to_pylist(), weights), pa.string()
            )
            yield block.select(["page_id", "url"]).append_column("text", texts)

    html_df = pages_df.select(
        named(page_id="bigint(page_id)", url="string(url)", html="string(html)")
    )
    return html_df.mapInArrow(extract_batches, "page_id long, url string, text string")


def extract_main_text_batch(
    html_pages: Iterable[str | None], weights: np.ndarray
) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = _parse_forest(html_pages)
    probabilities = forest.marginals(forest.features() @ weights).sum(axis=1)
    content_nodes = np.flatnonzero(
        (probabilities > 0.5) & (forest.shapes == NodeType.TEXT)
    )
    nodes_by_page = np.split(
        content_nodes, np.searchsorted(content_nodes, forest.roots)
    )[1:]
    return [
        BLOCK_SEPARATOR.join(forest.texts[node] for node in nodes.tolist())
        for nodes in nodes_by_page
    ]


def _parse_forest(html_pages: Iterable[str | None]) -> Forest:
    trees = PageTrees()
    for html in html_pages:
        trees.add_page(html)
    return Forest(trees)


def _split_blocks(main_text: str) -> set[str]:
    return {" ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)}
