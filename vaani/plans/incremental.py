"""Named jobs that follow manifest deliveries: the processed table and the corpus profile, probing new clips only."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vaani.operators import probe as P
from vaani.session import scratch_path
from vaani.sources import tables as io
from vaani.streaming import changelog, deliveries, profile


def refresh_probes(spark: SparkSession, clips: DataFrame, path: str) -> DataFrame:
    """Bring the probe table at ``path`` up to date and return it.

    Only clips that are new there, or whose modification time changed, are
    probed. A clip that has since been deleted keeps its last probe.
    """
    version = ["audio_path", "modification_time"]
    try:
        known = changelog.read_log(spark, path)
    except AnalysisException:  # no table yet: every clip is new
        known = None
    if known is not None:
        new = clips.select(*version).join(known.select(*version), version, "left_anti")
        clips = clips.join(new, version, "left_semi")
    changelog.write_batch(P.probe_clips(clips, keep=["modification_time"]), path, time.time_ns())
    return (changelog.fold_latest(changelog.read_log(spark, path), ["audio_path"], ["modification_time"])
            .drop("modification_time"))


def incremental_manifest_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge every pending delivery of ``manifest_rows`` into the processed
    table (a fresh one under the checkpoint folder unless given), then run
    the merge again to show that applied deliveries are skipped."""
    table = table_path or scratch_path(spark, "processed_by_delivery")
    probes = refresh_probes(spark, io.read_clip_audio(spark, root), f"{table}/_probes")
    manifest = io.read_manifest_rows(spark, root)
    deliveries.apply_deliveries(spark, manifest, table)
    deliveries.apply_deliveries(spark, manifest, table)
    return deliveries.merged_table(spark, table, probes)


def profile_each_delivery(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """The corpus profile after each delivery of ``manifest_rows``: clips,
    hours, speakers and clip lengths per language so far. Deliveries that the
    profile at ``table_path`` already holds are skipped."""
    table = table_path or scratch_path(spark, "delivery_profile")
    probes = refresh_probes(spark, io.read_clip_audio(spark, root), f"{table}/_probes")
    profile.profile_deliveries(spark, io.read_manifest_rows(spark, root), probes, table)
    return profile.delivery_profiles(spark, table)
