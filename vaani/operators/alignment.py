"""Which words a transcription got wrong, from word alignments.

An alignment needs the whole table of edit counts of a pair, which column
expressions cannot keep, so it runs in an Arrow pass. Each pair leaves that
pass as its distinct aligned words with counts; all totals are Spark
aggregates.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.functions.text import words

_ALIGNED = pa.list_(pa.struct([("ref_word", pa.string()), ("hyp_word", pa.string()), ("n", pa.int64())]))


def align_words(ref: Sequence[str], hyp: Sequence[str]) -> list[tuple[str, str]]:
    """Aligned word pairs with the fewest edits; '' stands for a missing word.

    Found from the last words backwards: pairing two words is preferred to
    deleting the reference word, and that to inserting the predicted one.
    """
    ids = {word: i for i, word in enumerate(dict.fromkeys([*ref, *hyp]))}
    predicted = np.array([ids[word] for word in hyp], dtype=np.int64)
    steps = np.arange(len(hyp) + 1)
    edits = np.empty((len(ref) + 1, len(hyp) + 1), dtype=np.int32)
    edits[0] = steps
    for i, word in enumerate(ref):
        row = edits[i] + 1
        row[1:] = np.minimum(row[1:], edits[i, :-1] + (predicted != ids[word]))
        # An insertion costs one per step to the right, so a running minimum settles the row.
        edits[i + 1] = np.minimum.accumulate(row - steps) + steps
    pairs = []
    i, j = len(ref), len(hyp)
    while i or j:
        if i and j and edits[i, j] == edits[i - 1, j - 1] + (ref[i - 1] != hyp[j - 1]):
            i, j = i - 1, j - 1
            pairs.append((ref[i], hyp[j]))
        elif i and edits[i, j] == edits[i - 1, j] + 1:
            i -= 1
            pairs.append((ref[i], ""))
        else:
            j -= 1
            pairs.append(("", hyp[j]))
    return pairs[::-1]


def aligned_words(pairs: DataFrame) -> DataFrame:
    """One row per utterance, run and distinct aligned word pair: run_id,
    split, language, ref_word, hyp_word and ``n``, how often it occurs there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"ref_word": r, "hyp_word": h, "n": n} for (r, h), n in Counter(align_words(ref, hyp)).items()]
                     for ref, hyp in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, _ALIGNED)],
                                             ["run_id", "split", "language", "aligned"])

    split_words = pairs.select("run_id", "split", "language", words("text").alias("ref"), words("prediction").alias("hyp"))
    return (split_words.mapInArrow(run, "run_id string, split string, language string, "
                                        "aligned array<struct<ref_word: string, hyp_word: string, n: bigint>>")
            .select("run_id", "split", "language", F.inline("aligned")))


def word_confusions(pairs: DataFrame) -> DataFrame:
    """Substituted, deleted and inserted words per run, split and language."""
    kind = (F.when(F.col("hyp_word") == "", "deletion").when(F.col("ref_word") == "", "insertion")
            .otherwise("substitution"))
    return (aligned_words(pairs).where(F.col("ref_word") != F.col("hyp_word"))
            .groupBy("run_id", "split", "language", "ref_word", "hyp_word")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("num_utterances"))
            .select("run_id", "split", "language", kind.alias("kind"), "ref_word", "hyp_word", "occurrences",
                    "num_utterances"))


def script_errors(pairs: DataFrame) -> DataFrame:
    """How many reference words of each script were substituted or deleted.

    A word with a letter a-z is 'latin'; another with a Devanagari or Telugu
    character (danda signs apart) is 'native'; the rest is 'other'.
    """
    script = (F.when(F.col("ref_word").rlike("[a-z]"), "latin")
              .when(F.col("ref_word").rlike(r"[\x{0900}-\x{0963}\x{0966}-\x{097F}\x{0C00}-\x{0C7F}]"), "native")
              .otherwise("other"))
    deleted = F.col("hyp_word") == ""
    changed = ~deleted & (F.col("hyp_word") != F.col("ref_word"))
    return (aligned_words(pairs).where(F.col("ref_word") != "").withColumn("script", script)
            .groupBy("run_id", "split", "language", "script")
            .agg(F.sum("n").alias("ref_words"),
                 F.sum(F.when(changed, F.col("n")).otherwise(0)).alias("substituted"),
                 F.sum(F.when(deleted, F.col("n")).otherwise(0)).alias("deleted"))
            .withColumn("error_rate", (F.col("substituted") + F.col("deleted")) / F.col("ref_words")))
