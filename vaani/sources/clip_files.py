"""Loose audio files: headers read by byte ranges, and clip tables stored for joins on their paths."""

from __future__ import annotations

from functools import reduce
from typing import BinaryIO, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaani.functions import wav
from vaani.functions.folders import open_folder
from vaani.operators import probe as P
from vaani.session import scratch_path
from vaani.sources import tables as io

def read_header(stream: BinaryIO, size: int, first: int = P.PREFIX_BYTES) -> dict:
    """The facts of a WAV header, reading on only while the header itself goes on."""
    start = stream.read(first)
    while (header := wav.walk_header(start, size))["status"] == wav.NEED_MORE and len(start) < size:
        start += stream.read(len(start))
    return header


def listed_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """audio_path and length of every file under ``root`` that is not empty.

    Workers list the folders with PyArrow, one level after the other, so the
    driver never holds the files. Hidden files and folders are skipped and
    ``glob`` is matched against file names, as Spark's own sources do.
    """
    folder = io.qualified(spark, root)
    open_folder(folder)  # an unknown scheme fails here, before any work
    cores = spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            # A folder below the root may have vanished since it was listed.
            found = system.get_file_info(pafs.FileSelector(f"{base}/{path}".rstrip("/"), allow_not_found=path != ""))
            for start in range(0, len(found), 10_000):
                some = found[start:start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{path}/{info.base_name}".lstrip("/") for info in some], pa.string()),
                     pa.array([info.base_name for info in some], pa.string()),
                     pa.array([info.size if info.is_file else None for info in some], pa.int64())],
                    ["audio_path", "name", "length"])

    hidden = "name like '.%' or name like '\\_%' and name not like '%=%' or name like '%._COPYING_'"
    wanted = F.col("name").rlike(f"(?s)^(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()})$")
    folders, files = spark.createDataFrame([("",)], "audio_path string"), []
    while not folders.isEmpty():
        path = scratch_path(spark, "listed")
        (folders.repartition(cores).mapInArrow(run, "audio_path string, name string, length bigint")
         .where(f"not ({hidden})").write.parquet(path))
        level = spark.read.schema("audio_path string, name string, length bigint").parquet(path)
        files.append(level.where("length > 0").where(wanted).select("audio_path", "length"))
        folders = level.where("length is null").select("audio_path")
    return reduce(DataFrame.unionByName, files)


def file_headers(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """audio_path, length and header (``hdr``) of every file under ``root``, from a few KiB of each.

    Workers list the files and open them with PyArrow. A file that has
    vanished since counts as unreadable.
    """
    folder = io.qualified(spark, root)
    files = listed_files(spark, root, glob).repartition(4 * spark.sparkContext.defaultParallelism)
    schema = f"audio_path string, length bigint, hdr {P.HEADER_TYPE.simpleString()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            headers = []
            for path, size in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    with system.open_input_file(f"{base}/{path}") as stream:
                        headers.append(read_header(stream, size))
                except FileNotFoundError:
                    headers.append({"status": wav.NOT_RIFF})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(headers, P.HEADER_ARROW_TYPE)],
                                             ["audio_path", "length", "hdr"])

    return files.mapInArrow(run, schema)


def probe_folder(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``probe_clips`` for the loose files under ``root``, without reading their samples.

    On file systems that only Hadoop knows, whole files are read instead.
    """
    try:
        return P.probed(file_headers(spark, root, glob))
    except pa.ArrowInvalid:
        return P.probe_clips(io.read_audio_folder(spark, root, glob))


def store_bucketed_clips(clips: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """``clips`` as a catalog table whose files are dealt by audio_path.

    Joins on audio_path then leave the clips' bytes where they are and only
    move the other side's rows. Size ``buckets`` so that one bucket fits a task.
    """
    (clips.repartition(buckets, "audio_path").write.mode("overwrite").option("path", path)
     .bucketBy(buckets, "audio_path").sortBy("audio_path").saveAsTable(table))
    return clips.sparkSession.table(table)
