"""Small result files with exact names, written through Hadoop's file systems.

For figures per run or language, whose number the experiments bound; tables
that grow with the corpus go through ``vaani.sources.sinks``.
"""

from __future__ import annotations

import csv
import io
import json
from typing import Any, Iterable, Mapping, Sequence

from pyspark.sql import SparkSession


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """One UTF-8 file at ``path``, on any file system that Spark reads, replacing an earlier one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    stream = system.create(target, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_json_object(spark: SparkSession, path: str, values: Mapping[str, Any]) -> None:
    write_text(spark, path, json.dumps(values, ensure_ascii=False) + "\n")


def write_csv(spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence[Any]]) -> None:
    """A CSV with a header; nulls are empty fields and quotes are doubled."""
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    write_text(spark, path, text.getvalue())
