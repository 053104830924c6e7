"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.llm.workspace import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: hang each node's neighbours on the smallest among them.

    ``links`` hold a larger id ``a`` and a smaller one ``b``. ``both_ways``
    looks at all neighbours and moves the larger ones; otherwise only smaller
    neighbours are looked at, and moved with the node itself.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node ``a`` with the smallest id ``b`` it is connected to.

    Large and small star steps alternate until the links stand still, which
    takes a number of rounds that grows with the logarithm of the component's
    size. Links stay distributed; only a checksum reaches the driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "links")
    checksum = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == checksum:
            return links
        checksum = found
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
