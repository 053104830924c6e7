"""Session setup and shared scratch locations.

Jobs never pick a machine-local folder for intermediate tables: anything that
must outlive a stage (stream checkpoints, changelog tables, cut lineage) goes
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# A clip may take megabytes, and Spark reads Parquet by thousands of rows. With
# this limit a task holds a few clips at a time.
CLIP_ROWS = ("spark.sql.parquet.columnarReaderBatchSize", 32)
# Spark and its Python workers each hold several copies of the batch that passes
# between them, so clips pass by a few megabytes. Tables without clips are
# bounded by their rows long before.
CLIP_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)

# Settings every job in this package relies on: UTC wall clock for day
# boundaries, adaptive execution for join strategy and skew, Arrow batches
# small enough that a batch of decoded clips fits in a Python worker, and a
# 1 MiB floor on file splits: audio jobs spend far more time per byte than
# text jobs, so a small clip table should still spread over every core
# (large tables keep splitting at spark.sql.files.maxPartitionBytes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.files.openCostInBytes": "1048576",
    # Runtime bloom filters prune clip scans before a semi join shuffles
    # their bytes; the filter is capped in size (spark.sql.optimizer.runtime.
    # bloomFilter.maxNumBits), so a large list of wanted paths may build it.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    CLIP_ROWS[0]: str(CLIP_ROWS[1]),
    CLIP_BYTES[0]: str(CLIP_BYTES[1]),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vaani",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def size_in_bytes(setting: str) -> int:
    """A size as Spark's settings spell it: 4194304, 4194304b, 4m or 4mb."""
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", setting.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def limit_clip_batches(spark: SparkSession) -> None:
    """Lower the session's Parquet and Arrow batches to what tables with clips can bear; lower settings stay."""
    for key, most in (CLIP_ROWS, CLIP_BYTES):
        if not 0 < size_in_bytes(spark.conf.get(key)) <= most:
            spark.conf.set(key, most)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: a job must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = _context(spark)
        root = context.getCheckpointDir() if context is not None else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one
    (Spark Connect), where the server's own settings apply."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Executors unpickle the package's UDFs by module name, so the package is
    zipped on the driver once per application and handed to Spark's file
    distribution with ``addPyFile``.
    """
    sc = _context(spark)
    if sc is None or sc.applicationId in _SHIPPED:
        return
    import importlib.util
    import os
    import tempfile
    import zipfile

    if importlib.util.find_spec("vaani") is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="vaani-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
