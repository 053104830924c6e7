"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaani.llm import decontamination, line_chunks, near_copies, packing, quality_rules
from vaani.llm.workspace import read_documents, stored

# Each function takes (spark, docs, root) and works on all that the stage before kept.
STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("line dedup", line_chunks.cut_repeats),
    ("near-copy removal", near_copies.keep_one_copy),
    ("benchmark decontamination", decontamination.drop_leaks),
    ("packing", packing.packed_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing each result to shared storage."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
