"""Structured Streaming jobs: manifest ingest, intake hours, evaluation
scores and clip probing, each resumable from its checkpoint.

Sinks are written from ``foreachBatch``: the processed manifest as a keyed
table (``vaani.sources.keyed_table``), the others as keyed changelogs
(``vaani.streaming.changelog``). A batch id always maps to the same files, so a
batch replayed after a failure or restart overwrites itself. Progress lives in
the checkpoint folder the caller names, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaani.config import KEY_COLUMNS, PreprocessConfig
from vaani.functions.time import utc_date
from vaani.operators import manifest as M
from vaani.operators import probe as P
from vaani.operators import scoring as SC
from vaani.sources import keyed_table
from vaani.streaming import changelog


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_manifest(manifest_stream: DataFrame, table_path: str, checkpoint: str,
                    config: PreprocessConfig | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the processed manifest current as manifest rows arrive.

    Each micro-batch is cleaned and merged by key into the stored table,
    whether its clips have arrived or not; the row received last stays.
    ``processed_table`` joins the clips' durations.
    """
    M.require_columns(manifest_stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge(M.clean_rows(batch, config), table_path, batch_id, KEY_COLUMNS, ["received_at"])

    return _start(manifest_stream, sink, checkpoint, available_now)


def processed_table(spark: SparkSession, table_path: str, probes: DataFrame,
                    config: PreprocessConfig | None = None) -> DataFrame:
    """The processed manifest kept by ``ingest_manifest``: per key, the row
    received last. Durations come from ``probes``, such as the table that
    ``probe_arrivals`` keeps, so a row waits for its clip and is never lost."""
    return M.usable_rows(keyed_table.read(spark, table_path), probes, config)


def intake_hours(manifest_stream: DataFrame, table_path: str, checkpoint: str,
                 watermark: str = "7 days", config: PreprocessConfig | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Record which manifest keys came in and when they were recorded, for
    running usable hours per day.

    Rows without recorded_at are dropped; the rest are cleaned. A 7-day
    watermark on recorded_at bounds the dedup state; rows later than the
    watermark are not counted. Each key goes to a changelog with every time it
    was received at; ``intake_table`` counts the earliest.
    """
    rows = M.clean_rows(manifest_stream.where(F.col("recorded_at").isNotNull()), config)
    seen = (rows.withWatermark("recorded_at", watermark)
            .dropDuplicatesWithinWatermark([*KEY_COLUMNS, "received_at"])
            .select(*KEY_COLUMNS, "recorded_at", "received_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, table_path, batch_id)

    return _start(seen, sink, checkpoint, available_now)


def intake_table(spark: SparkSession, table_path: str, probes: DataFrame,
                 config: PreprocessConfig | None = None) -> DataFrame:
    """Usable clips and hours per UTC recording day and language so far; each
    key counts once, on the recording day of its earliest received row."""
    earliest = F.min_by("recorded_at", F.struct("received_at", "batch"))
    keys = changelog.read_log(spark, table_path).groupBy(*KEY_COLUMNS).agg(earliest.alias("recorded_at"))
    return (M.usable_rows(keys, probes, config)
            .groupBy(utc_date("recorded_at").alias("day"), "language")
            .agg(F.count(F.lit(1)).alias("num_samples"), (F.sum("duration_seconds") / 3600.0).alias("hours")))


def score_predictions(hypotheses_stream: DataFrame, references: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Score predictions as they arrive against the references of their clip.

    Each micro-batch keeps one row per (run_id, audio_path), pairs it with
    every reference row of that clip and writes per-utterance counts to a
    changelog keyed by run and reference, so a retried prediction lands on
    the same key and counts once. The runs seen go to a second changelog,
    ``<table_path>_runs``, so a run is scored even before any of its
    predictions meets a reference.
    """
    refs = references.select(*KEY_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        preds = SC.distinct_predictions(batch)
        pairs = (refs.join(preds, "audio_path")
                 .select("run_id", *KEY_COLUMNS, F.coalesce("prediction", F.lit("")).alias("prediction")))
        scored = SC.utterance_errors(pairs).select(
            "run_id", *KEY_COLUMNS, "word_edits", "ref_words", "char_edits", "ref_chars")
        changelog.write_batch(scored, table_path, batch_id)
        changelog.write_batch(batch.select("run_id").distinct(), f"{table_path}_runs", batch_id)

    return _start(hypotheses_stream, sink, checkpoint, available_now)


def current_metrics(spark: SparkSession, table_path: str, references: DataFrame) -> DataFrame:
    """Run scores from the scored changelog: references still without a
    prediction count against '' (all reference words and characters are
    edits)."""
    scored = changelog.fold_latest(changelog.read_log(spark, table_path), ["run_id", *KEY_COLUMNS])
    run_list = changelog.read_log(spark, f"{table_path}_runs").agg(F.sort_array(F.collect_set("run_id"))).scalar()
    unscored = (references.select(*KEY_COLUMNS, F.explode(run_list).alias("run_id"))
                .join(scored.select("run_id", *KEY_COLUMNS), ["run_id", *KEY_COLUMNS], "left_anti")
                .withColumn("prediction", F.lit("")))
    missing = SC.utterance_errors(unscored).select(
        "run_id", *KEY_COLUMNS, "word_edits", "ref_words", "char_edits", "ref_chars")
    return SC.error_rates(scored.unionByName(missing), ["run_id", "split"])


def probe_arrivals(clip_stream: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Probe clips as their files arrive; each batch's probes go to the
    changelog keyed by audio_path."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(P.probe_clips(batch), table_path, batch_id)

    return _start(clip_stream, sink, checkpoint, available_now)


def probe_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current probes kept by ``probe_arrivals``: one row per audio_path."""
    return changelog.fold_latest(changelog.read_log(spark, table_path), ["audio_path"])
