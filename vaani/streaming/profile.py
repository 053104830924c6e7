"""A corpus profile kept current with every delivery.

Counts and hours are exact; speakers and clip lengths are kept as sketches
that merge. The profile after each delivery is stored, so the next one only
adds its own rows to the last. Of earlier deliveries, only the digests of the
keys already counted are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS, PreprocessConfig
from vaani.operators import manifest as M
from vaani.streaming import changelog
from vaani.streaming.deliveries import pending_deliveries

# Sketch sizes: speakers within 3 % and ranks within 0.5 %, both with near certainty.
HLL_BITS, KLL_SIZE = 14, 1000
STATE = "language string, num_samples bigint, seconds decimal(38,9), speakers binary, durations binary, seq bigint"


def _stored(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """Batches written before number ``before``; later ones belong to a run that broke off."""
    if before == 0:
        return spark.createDataFrame([], f"{schema}, batch int")
    return changelog.read_log(spark, path).where(F.col("batch") < before)


def profile_deliveries(spark: SparkSession, manifest_rows: DataFrame, probes: DataFrame, table_path: str,
                       config: PreprocessConfig | None = None) -> int:
    """Add every delivery of ``manifest_rows`` that the profile at ``table_path`` lacks; returns their number.

    ``probes`` holds audio_path and duration_seconds of the clips. A key counts
    from the first delivery that has a usable row of it.
    """
    M.require_columns(manifest_rows)
    ordered, start = pending_deliveries(spark, manifest_rows, f"{table_path}/_applied")
    pending = ordered.count()
    if pending == 0:
        return 0
    usable = M.usable_rows(M.clean_rows(manifest_rows.join(ordered, "batch_file"), config), probes, config)
    usable = usable.select(F.sha2(F.to_json(F.struct(*KEY_COLUMNS)), 256).alias("key"), "language", "speaker_id",
                           "duration_seconds", "seq").checkpoint()
    counted = _stored(spark, f"{table_path}/keys", "key string", start)
    new = (usable.groupBy("key", "language", "duration_seconds").agg(F.min("seq").alias("seq"))
           .join(counted.select("key"), "key", "left_anti").checkpoint())
    changelog.write_batch(new.select("key"), f"{table_path}/keys", start)
    samples = new.groupBy("language", "seq").agg(
        F.count("*").alias("num_samples"), F.sum(F.col("duration_seconds").cast("decimal(18,9)")).alias("seconds"),
        F.kll_sketch_agg_double("duration_seconds", KLL_SIZE).alias("durations"))
    speakers = usable.where(F.col("speaker_id").isNotNull()).groupBy("language", "seq").agg(
        F.hll_sketch_agg("speaker_id", HLL_BITS).alias("speakers"))
    earlier = _stored(spark, f"{table_path}/states", STATE, start).where(F.col("seq") == start - 1).drop("batch")
    changes = samples.join(speakers, ["language", "seq"], "full").unionByName(earlier)
    # A few rows per delivery and language: every state sums up the changes until then.
    states = (changes.select("*", F.explode(F.sequence(F.greatest("seq", F.lit(start)), F.lit(start + pending - 1)))
                             .alias("state")).groupBy("language", F.col("state").alias("seq"))
              .agg(F.sum("num_samples").alias("num_samples"),
                   F.sum("seconds").cast("decimal(38,9)").alias("seconds"),
                   F.hll_union_agg("speakers").alias("speakers"),
                   F.kll_merge_agg_double("durations").alias("durations")))
    changelog.write_batch(states, f"{table_path}/states", start)
    ordered.write.mode("append").parquet(f"{table_path}/_applied")
    return pending


def delivery_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The profile after each delivery: samples, hours, speakers and clip lengths per language so far."""
    states = changelog.read_log(spark, f"{table_path}/states").where("num_samples > 0")

    def length(share: float):
        return F.kll_sketch_get_quantile_double("durations", F.lit(share))

    return states.join(spark.read.parquet(f"{table_path}/_applied"), "seq").select(
        "batch_file", "language", "num_samples", (F.col("seconds").cast("double") / 3600).alias("hours"),
        F.coalesce(F.hll_sketch_estimate("speakers"), F.lit(0)).alias("speakers_approx"),
        length(0.5).alias("p50"), length(0.9).alias("p90"))
