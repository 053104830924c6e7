"""Benchmark decontamination by size-partitioned MinHash containment search.

A document holds a test item if it has at least a given share of the item's
five-word shingles. A long document has almost nothing in common with a short
item as sets, so similarity sketches of both would not meet. Instead, items are
partitioned by size, and each partition keeps as many of an item's smallest
shingle hashes as a document may miss, plus one. A document that holds the item
must then contain at least one of them, however long it is, so the search
loses nothing. Candidates are verified on the shingles themselves. Items of fewer
words than a shingle are their own partition: each is looked up as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.workspace import broadcast_if_small, read_documents, stored

RUN = 5

WORDS = r"filter(split(lower(coalesce({}, '')), '[^\\p{{L}}\\p{{N}}]+'), w -> w <> '')"
HASHES = f"""case when size(words) >= {RUN} then transform(sequence(0, size(words) - {RUN}),
    i -> xxhash64({", ".join(f"words[i + {k}]" for k in range(RUN))})) else array() end"""
SHINGLES = f"""array_distinct(case when size(words) >= {RUN} then transform(sequence(1, size(words) - {RUN - 1}),
    i -> array_join(slice(words, i, {RUN}), ' ')) else array() end)"""


def smallest_hashes(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, hash): the part of each item's hashes that no holder can miss whole.

    A partition holds items of up to twice as many shingles as its smallest
    ones; the number kept follows from the largest size in the partition.
    """
    hashes = items.select("item_id", F.expr(WORDS.format("text")).alias("words")).select(
        "item_id", F.expr(f"array_sort(array_distinct({HASHES}))").alias("hashes")).where("size(hashes) > 0")
    largest = "shiftleft(2L, cast(floor(log2(size(hashes))) as int)) - 1"
    return hashes.select("item_id", F.explode(F.expr(
        f"slice(hashes, 1, cast(floor({1 - containment} * ({largest}) + 1e-9) as int) + 1)")).alias("hash"))


def find_short_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) for items of under five words whose words stand in a row in a document; None without such items."""
    short = stored(items.select("item_id", F.expr(WORDS.format("text")).alias("words")).where(
        F.size("words").between(1, RUN - 1)).select("item_id", F.size("words").alias("length"),
                                                    F.array_join("words", " ").alias("phrase")), "short-items")
    lengths = [row.length for row in short.select("length").distinct().collect()]  # at most four
    if not lengths:
        return None
    phrases = [F.expr(f"""case when size(words) >= {n} then transform(sequence(1, size(words) - {n - 1}),
        i -> array_join(slice(words, i, {n}), ' ')) else array() end""") for n in lengths]
    found = docs.select("doc_id", F.expr(WORDS.format("text")).alias("words")).select(
        "doc_id", F.explode(F.array_distinct(F.concat(*phrases))).alias("phrase"))
    return found.join(broadcast_if_small(short), "phrase").select("doc_id", "item_id").distinct()


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """One row per document and test item that it holds.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns doc_id,
    item_id, ``found`` and ``shingles`` (distinct shingles of the item, in the
    document and in all) and ``containment``. Words are lower-cased letters
    and digits. An item of under five words counts as one shingle. Texts
    without words, empty and null ones hold nothing and are found nowhere;
    repeated rows give one result; a row without an id is not searched.
    """
    items = items.where("item_id is not null")
    sketch = stored(smallest_hashes(items, containment), "item-hashes")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    hashes = docs.select("doc_id", F.expr(WORDS.format("text")).alias("words")).select(
        "doc_id", F.explode(F.expr(HASHES)).alias("hash"))
    candidates = stored(hashes.join(broadcast_if_small(sketch), "hash").groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items")), "candidates")
    shingles = items.select("item_id", F.expr(WORDS.format("text")).alias("words")).select(
        "item_id", F.expr(SHINGLES).alias("wanted"))
    held = docs.join(broadcast_if_small(candidates, "size(items) + 1"), "doc_id").select(
        "doc_id", "items", F.expr(WORDS.format("text")).alias("words")).select(
        "doc_id", "items", F.expr(SHINGLES).alias("there")).select(
        "doc_id", F.explode("items").alias("item_id"), "there")
    found = held.join(shingles, "item_id").select(
        "doc_id", "item_id", F.expr("size(array_intersect(wanted, there))").alias("found"),
        F.size("wanted").alias("shingles")).withColumn(
        "containment", F.col("found") / F.col("shingles")).where(
        F.col("found") >= F.col("shingles") * F.lit(containment) - 1e-9).distinct()
    short = find_short_items(docs, items)
    return found if short is None else found.unionByName(short.select(
        "*", F.lit(1).alias("found"), F.lit(1).alias("shingles"), F.lit(1.0).alias("containment")))


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents under ``root`` hold which benchmark items."""
    return find_items(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    leaks = stored(find_items(docs, items).select(F.col("doc_id").alias("leak_id")).distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), docs["doc_id"] == leaks["leak_id"], "left_anti")
