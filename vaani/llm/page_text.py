"""The main text of web pages: articles without the menus, notices and comments around them."""

from __future__ import annotations

import pickle
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.block_labeller import BlockLabeller, Features
from vaani.llm.page_blocks import text_blocks
from vaani.llm.page_layouts import landmark_labels, layouts
from vaani.session import ship_package

SCHEMA = "page_id long, url string, text string, n_chars long"
# Blocks that are labelled together.
POOL_BLOCKS = 20_000


def train_labeller(pages: DataFrame, sample: int = 300, longest: int = 200_000, drawn: int = 1200) -> BlockLabeller:
    """A labeller fitted to ``drawn`` random layouts filled with the text of real pages, and to these themselves.

    ``sample`` pages are chosen by hash among those of up to ``longest``
    characters. Those that mark their article as one are examples too. The fit
    runs in one task over this bounded sample.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [list(text_blocks(page)) for batch in batches for page in batch.column(0).to_pylist()]
        lines = [block.text for blocks in found for block in blocks]
        examples = layouts(lines or ["text"], drawn)
        examples += 2 * [(blocks, labels) for blocks in found if (labels := landmark_labels(blocks)) is not None]
        features, labeller = Features(), BlockLabeller()
        labeller.fit([features.page(blocks) for blocks, _ in examples], [labels for _, labels in examples])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(labeller)])], ["labeller"])

    chosen = (pages.where(F.length("html") <= longest).select("html", F.xxhash64("html").alias("place"))
              .orderBy("place", "html").limit(sample).select("html"))
    return pickle.loads(chosen.coalesce(1).mapInArrow(fit, "labeller binary").first().labeller)


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    The blocks of main text are joined by line feeds in page order. A null or
    empty page, or one without main text, gives an empty text. Rows are kept
    one by one, repeated ids included, and further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()

        def extracted(rows: list, pool: list[list]) -> pa.RecordBatch:
            chosen = labeller.main_blocks([features.page(blocks) for blocks in pool])
            texts = ["\n".join(block.text for block, main in zip(blocks, mains) if main)
                     for blocks, mains in zip(pool, chosen)]
            ids, urls = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            rows, pool, held = [], [], 0
            for page_id, url, page in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((page_id, url))
                pool.append(list(text_blocks(page)))
                held += len(pool[-1])
                if held > POOL_BLOCKS:
                    yield extracted(rows, pool)
                    rows, pool, held = [], [], 0
            if rows:
                yield extracted(rows, pool)

    return pages.select("page_id", "url", "html").mapInArrow(run, SCHEMA)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page under ``root``, by a labeller trained with their own lines."""
    ship_package(spark)
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return main_text(pages, train_labeller(pages))
