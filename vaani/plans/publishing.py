"""Named job: the result files of transcription experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.operators import scoring as SC
from vaani.plans.scoring import scored_pairs
from vaani.session import scratch_path
from vaani.sources import result_files
from vaani.sources import tables as io

METRICS_SUFFIX = "_metrics.json"


def _figures(table: DataFrame, names: list[str]) -> DataFrame:
    """One row per file, run, language and figure."""
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                      for name in names])
    return table.select("file", "run_id", "language", F.inline(pairs))


def publish_experiment_results(spark: SparkSession, root: str, folder: str | None = None, split: str = "test",
                               probe_table: str | None = None) -> DataFrame:
    """Write the results of all runs on one split to ``folder`` and return the figures in the files.

    Each run gets RUN_metrics.json (split, num_samples, wer, cer);
    language_breakdown.csv holds the error rates per run and language, and
    training_resource_usage.csv the hours and memory of every registered run.
    Files of these names are replaced. In a file's name, a slash of the run's
    name is written %2F.
    """
    folder = (folder or scratch_path(spark, "experiment_results")).rstrip("/")
    errors = scored_pairs(spark, root, (split,), probe_table=probe_table)
    rates = SC.language_breakdown(errors).orderBy("run_id", "language").collect()
    metrics = [rate for rate in rates if rate.language == "all"]
    files = [f"{folder}/{rate.run_id.replace('/', '%2F')}{METRICS_SUFFIX}" for rate in metrics]
    for path, rate in zip(files, metrics):
        result_files.write_json_object(spark, path, {name: rate[name] for name in ("split", "num_samples", "wer", "cer")})
    breakdown, usage = f"{folder}/language_breakdown.csv", f"{folder}/training_resource_usage.csv"
    result_files.write_csv(spark, breakdown, ["run_id", "language", "wer", "cer"],
                           [(rate.run_id, rate.language, rate.wer, rate.cer) for rate in rates])
    runs = io.read_runs(spark, root).select("run_id", "training_hours", "gpu_memory_gb").orderBy("run_id")
    result_files.write_csv(spark, usage, runs.columns, runs.collect())

    file, everything = F.col("_metadata.file_name").alias("file"), F.lit("all").alias("language")
    tables = spark.read.option("header", True).option("escape", '"')
    found = _figures(tables.schema("run_id string, language string, wer double, cer double").csv(breakdown)
                     .select(file, "*"), ["wer", "cer"])
    found = found.unionByName(_figures(
        tables.schema("run_id string, training_hours double, gpu_memory_gb double").csv(usage)
        .select(file, "*", everything), ["training_hours", "gpu_memory_gb"]))
    if not files:
        return found
    run_id = F.replace(F.regexp_replace(F.col("file"), METRICS_SUFFIX + "$", ""), F.lit("%2F"), F.lit("/"))
    written = (spark.read.schema("split string, num_samples bigint, wer double, cer double").json(files)
               .select(file, "*", everything).withColumn("run_id", run_id))
    return found.unionByName(_figures(written, ["num_samples", "wer", "cer"]))
