"""Transcripts that transcription runs contradict with one voice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS
from vaani.functions.text import word_edit_distance, words
from vaani.operators.scoring import distinct_predictions


def suspect_transcripts(references: DataFrame, hypotheses: DataFrame) -> DataFrame:
    """References on which two runs agree with each other more than either agrees with the transcript.

    A pair's margin is the smaller distance of its predictions to the
    transcript, in words, less the distance between them. Each reference is
    shown with its pair of largest margin (ties: the first runs by name), if
    that is above 0. Predictions equal to the transcript can be in no such
    pair and are left out before pairs are formed; a clip has one prediction
    per run, so its pairs are bounded by the number of runs.
    """
    heard = distinct_predictions(hypotheses).where(F.col("prediction").isNotNull())
    off = (references.select(*KEY_COLUMNS).join(heard, "audio_path")
           .withColumn("edits", word_edit_distance(words("text"), words("prediction"))).where("edits > 0"))
    runs = off.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("run_id", "prediction", "edits"))).alias("runs"))
    pairs = (runs.select("*", F.posexplode("runs").alias("place", "a"))
             .select(*KEY_COLUMNS, "a", F.explode(F.slice("runs", F.col("place") + 2, F.size("runs"))).alias("b")))
    apart = word_edit_distance(words("a.prediction"), words("b.prediction"))
    margins = pairs.withColumn("margin", F.least("a.edits", "b.edits") - apart).where("margin > 0")
    best = margins.groupBy(*KEY_COLUMNS).agg(F.min(F.struct(
        (-F.col("margin")).alias("order"), F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
        F.col("a.prediction").alias("prediction_a"), F.col("b.prediction").alias("prediction_b"))).alias("best"))
    return best.select(*KEY_COLUMNS, (-F.col("best.order")).alias("margin"), "best.run_a", "best.run_b",
                       "best.prediction_a", "best.prediction_b")
