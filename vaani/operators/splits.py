"""Splits in which no speaker and no recording stands twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS, VALID_SPLITS


def _star_step(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest among them.

    ``links`` hold a larger node ``a`` and a smaller one ``b``. ``both_ways``
    looks at all neighbours and moves the larger ones; otherwise only smaller
    neighbours are looked at, and moved with the node itself.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a").where("b > a" if both_ways else "b <> least")
    hung = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (hung if both_ways else hung.unionByName(least.select("a", F.col("least").alias("b")))
            ).where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Each linked node ``a`` with the smallest node ``b`` that it is connected to.

    Large and small star steps alternate until the links stand still, in a
    number of rounds that grows with the logarithm of a group's size. Links
    stay distributed and are checkpointed each round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = links.checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        links = _star_step(_star_step(links, True), False)


def running_total(df: DataFrame, order_by: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows, without gathering the rows in one task."""
    ranged = df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition, so a single ordered window over it is small.
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_part", "_offset"))


def leak_free_splits(rows: DataFrame) -> DataFrame:
    """New splits for usable manifest rows (key columns, speaker_id, content_sha256, duration_seconds).

    Rows that share a clip, a clip's bytes or a speaker, directly or through
    other rows, form a group, named by its smallest audio_path. Groups are
    dealt whole, the longest first: to train until it has its former share of
    the hours, then to validation, then to test. So no split's share moves by
    more than the last group that train took. One row per distinct
    (audio_path, text, language).
    """
    rows = rows.select(*KEY_COLUMNS, "speaker_id", "content_sha256", "duration_seconds",
                       F.col("duration_seconds").cast("decimal(18,9)").alias("seconds")).distinct().checkpoint()
    # A star around the smallest path of each speaker and each recording: links grow with the rows, not with pairs.
    stars = [rows.where(F.col(shared).isNotNull()).select("audio_path", shared).distinct() for shared in
             ("speaker_id", "content_sha256")]
    links = [star.join(star.groupBy(shared).agg(F.min("audio_path").alias("b")), shared)
             .select(F.col("audio_path").alias("a"), "b") for star, shared in zip(stars, ("speaker_id", "content_sha256"))]
    groups = connected(links[0].unionByName(links[1])).withColumnRenamed("a", "audio_path")
    kept = (rows.select("audio_path", "text", "language", "duration_seconds", "seconds").distinct()
            .join(groups, "audio_path", "left").withColumn("group_id", F.coalesce("b", "audio_path")).drop("b"))
    former = rows.select(*KEY_COLUMNS, "seconds").distinct().groupBy().pivot("split", list(VALID_SPLITS)).agg(
        F.sum("seconds")).na.fill(0).first() or dict.fromkeys(VALID_SPLITS, 0)
    total = float(sum(former[split] for split in VALID_SPLITS)) or 1.0
    train = float(former["train"]) / total
    validation = train + float(former["validation"]) / total
    sizes = kept.groupBy("group_id").agg(F.sum("seconds").cast("decimal(28,9)").alias("seconds"))
    placed = running_total(sizes, [F.desc("seconds"), F.col("group_id")], "seconds", "before")
    share = F.col("before").cast("double") / placed.agg(F.sum("seconds").cast("double")).scalar()
    dealt = placed.select("group_id", F.when(share < train, "train").when(share < validation, "validation")
                          .otherwise("test").alias("split"))
    return kept.join(dealt, "group_id").select("audio_path", "text", "language", "split", "duration_seconds", "group_id")
