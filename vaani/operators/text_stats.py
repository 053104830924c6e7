"""Transcript text profiles: vocabulary, out-of-vocabulary rate, code points
and script checks.

Per-row work (splitting, counting within a row) is array expressions in the
JVM; only (language, word) or (language, code point) partial counts are
shuffled. Transcripts are bounded by the length filter, so per-row
``array_distinct`` and counting are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS
from vaani.functions.text import code_point_value, code_points, words

# Letters expected for each language tag: the Devanagari block for Hindi,
# the Telugu block for Telugu, Basic Latin through Latin Extended-B plus
# combining diacritics for English (Java regex class syntax).
SCRIPT_BLOCKS = {
    "hi": r"\x{0900}-\x{097F}",
    "te": r"\x{0C00}-\x{0C7F}",
    "en": r"\x{0000}-\x{024F}\x{0300}-\x{036F}",
}
LETTER_CLASS = r"[\p{L}\p{M}]"


def _distinct_counts(df: DataFrame, items_col: str, item_name: str) -> DataFrame:
    """Explode each row's distinct items with their in-row counts."""
    return (df.withColumn(item_name, F.explode(F.array_distinct(F.col(items_col))))
            .withColumn("in_row", F.size(F.filter(F.col(items_col), lambda x: x == F.col(item_name)))))


def vocabulary_frequency(processed: DataFrame, split: str = "train") -> DataFrame:
    """Word occurrences and utterances containing each word, per language."""
    rows = processed.where(F.col("split") == split).select("language", words("text").alias("ws"))
    per = _distinct_counts(rows, "ws", "word")
    return (per.groupBy("language", "word")
            .agg(F.sum("in_row").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("num_utterances")))


def oov_rate(processed: DataFrame, train_split: str = "train",
             eval_splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Share of evaluation words never seen in the same language's training
    transcripts, by occurrences and by distinct words."""
    vocab = (processed.where(F.col("split") == train_split)
             .select("language", F.explode(words("text")).alias("word"))
             .distinct()
             .withColumn("known", F.lit(True)))
    ev = processed.where(F.col("split").isin(list(eval_splits)))
    per_word = (_distinct_counts(ev.select("language", "split", words("text").alias("ws")), "ws", "word")
                .groupBy("language", "split", "word").agg(F.sum("in_row").alias("occ")))
    # Keep groups that have rows but no words.
    groups = ev.select("language", "split").distinct()
    marked = per_word.join(vocab, ["language", "word"], "left")
    unknown = F.col("known").isNull()
    counts = (marked.groupBy("language", "split")
              .agg(F.sum("occ").cast("bigint").alias("tokens"),
                   F.sum(F.when(unknown, F.col("occ")).otherwise(0)).cast("bigint").alias("oov_tokens"),
                   F.count(F.lit(1)).alias("distinct_words"),
                   F.count_if(unknown).alias("oov_distinct")))
    filled = (groups.join(counts, ["language", "split"], "left")
              .na.fill(0, ["tokens", "oov_tokens", "distinct_words", "oov_distinct"]))
    return filled.withColumn("oov_rate", F.try_divide(F.col("oov_tokens").cast("double"), F.col("tokens")))


def character_inventory(processed: DataFrame) -> DataFrame:
    """Occurrences and utterances per (language, code point) of the text."""
    rows = processed.select("language", code_points("text").alias("cps"))
    per = _distinct_counts(rows, "cps", "ch")
    return (per.groupBy("language", code_point_value(F.col("ch")).alias("code_point"))
            .agg(F.sum("in_row").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("num_utterances")))


def script_mismatch_rows(processed: DataFrame) -> DataFrame:
    """Rows where more than half the letters lie outside the language's
    expected script block."""
    foreign = F.lit(None).cast("int")
    for lang, block in SCRIPT_BLOCKS.items():
        pattern = rf"[\p{{L}}\p{{M}}&&[^{block}]]"
        foreign = F.when(F.col("language") == lang, F.regexp_count("text", F.lit(pattern))).otherwise(foreign)
    return (processed.select(*KEY_COLUMNS,
                             F.regexp_count("text", F.lit(LETTER_CLASS)).cast("bigint").alias("letters"),
                             foreign.cast("bigint").alias("foreign_letters"))
            .where((F.col("letters") > 0) & (F.col("foreign_letters") * 2 > F.col("letters"))))
