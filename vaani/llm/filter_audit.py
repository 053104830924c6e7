"""How document filters interact: what each one removes at every place in every order.

Each document's failures become one combination of letters. The combinations
are counted once over the corpus; every order of the filters is then worked
out from these counts, without touching the documents again.
"""

from __future__ import annotations

import math
from itertools import permutations
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.llm.workspace import broadcast_if_small, read_documents, stored


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


# When a text fails; the letters name the filters in results.
FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 100,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 80 * F.size(words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
    "D": lambda text: text.rlike(r"[#$%&*|]"),
}
REPEATED = "E"  # the text of a document with a smaller doc_id
# A text held by more than one document in so many is spread over several tasks.
HOT_SHARE = 1000


def earlier_copies(texts: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """The rows of ``texts`` (doc_id, text, hash, ...) whose text stands under a smaller doc_id too.

    ``counts`` (hash, copies) names the hashes found more than once. Only their
    texts are compared, each with the first holder of the same text. Followers
    of a very frequent text are dealt over as many tasks as it has thousandths
    of all documents, so first holders are repeated 1000 times at most in all.
    """
    parts = F.ceil(F.col("copies") * HOT_SHARE / F.lit(max(documents, 1))).alias("parts")
    candidates = texts.join(broadcast_if_small(stored(counts.select("hash", parts), "repeated-hashes")), "hash")
    first = (candidates.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("first_id"))
             .select("hash", "text", "first_id", F.explode(F.sequence(F.lit(1), "parts")).alias("part_no")))
    followers = candidates.withColumn("part_no", F.pmod(F.xxhash64("doc_id"), "parts") + 1)
    same = [followers[c] == first[c] for c in ("hash", "part_no", "text")]
    return followers.join(first, [*same, first["first_id"] < followers["doc_id"]], "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame,
                   filters: Mapping[str, Callable[[Column], Column]] = FILTERS) -> DataFrame:
    """Documents per lang, failed filters, and labels: part, failures, good, toxic, documents.

    A null lang or text is an empty one, and a document without labels is
    neither good nor toxic. Rows with equal doc_id count one by one and are not
    copies of each other; a row without a doc_id is never a copy. Of repeated
    labels, any 1 counts. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.xxhash64(text).alias("hash"))
    failed = F.concat(*[F.when(fails(F.col("text")), name).otherwise("") for name, fails in filters.items()])
    measured = stored(texts.select("doc_id", "part", "hash", failed.alias("failures"), F.lit(1).alias("documents")),
                      "filter-failures")
    counts = measured.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1")
    copies = earlier_copies(texts, counts, measured.count()).select(
        "doc_id", "part", "hash", F.lit(REPEATED).alias("failures"), F.lit(0).alias("documents"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    known = (measured.unionByName(copies).groupBy("doc_id", "part", "hash")
             .agg(F.array_join(F.array_sort(F.collect_set("failures")), "").alias("failures"),
                  F.sum("documents").alias("documents"))
             .join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"]))
    return known.groupBy("part", "failures", "good", "toxic").agg(F.sum("documents").alias("documents"))


def order_effects(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter removes in every order of ``filters``, from counts per combination.

    One row per part, filter_order and step, zeros included. The sum of a
    filter's removals over all orders follows from the combination's size: of
    the filters that a document fails, each comes first in equally many orders.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))))
    fails = F.contains(F.col("failures"), F.substring("filter_order", F.col("step"), F.lit(1)))

    def passes(done: Column) -> Column:
        before = F.substring("filter_order", F.lit(1), done)
        return F.call_function("translate", F.col("failures"), before, F.lit("")) == F.col("failures")

    def total(condition: Column, weight: Column = F.lit(1)) -> Column:
        return F.sum(F.when(condition, F.col("documents") * weight).otherwise(0)).cast("long")

    removed = fails & passes(F.col("step") - 1)
    first_in = (F.lit(math.factorial(len(filters))) / F.length("failures")).cast("long")
    return steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(passes(F.col("step"))).alias("kept"), total(removed).alias("removed"),
        total(fails & ~passes(F.col("step") - 1)).alias("redundant"),
        total(fails & (F.length("failures") == 1)).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails, first_in).alias("shapley"))


def filter_order_report(spark: SparkSession, root: str) -> DataFrame:
    """The effects of all filter orders on the documents under ``root``, per language."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return order_effects(failure_counts(read_documents(spark, root), labels), "".join(FILTERS) + REPEATED)


# The same report in DuckDB's SQL.
FILTER_ORDER_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), first_holders AS (SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text),
marked AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'), 'E': coalesce(doc_id > first_id, false)} AS fails
    FROM texts JOIN first_holders USING (text) LEFT JOIN labels USING (doc_id)
), combined AS (
    SELECT part, good, toxic, count(*) AS n,
           concat(if(fails.A, 'A', ''), if(fails.B, 'B', ''), if(fails.C, 'C', ''), if(fails.D, 'D', ''),
                  if(fails.E, 'E', '')) AS failures
    FROM marked GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT combined.*, filter_order, step, contains(failures, filter_order[step]) AS failing,
           translate(failures, filter_order[1:step - 1], '') <> failures AS gone
    FROM combined, orders, range(1, 6) r(step)
), counted AS (
    SELECT part, filter_order, step,
           sum(if(gone OR failing, 0, n)) AS kept, sum(if(failing AND NOT gone, n, 0)) AS removed,
           sum(if(failing AND gone, n, 0)) AS redundant,
           sum(if(failing AND len(failures) = 1, n, 0)) AS unique_fails,
           sum(if(failing AND NOT gone AND good, n, 0)) AS good_lost,
           sum(if(failing AND NOT gone AND toxic, n, 0)) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed,
       redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost,
       toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
"""
