"""Reading clip headers: duration, rate, channels, encoding and truncation.

The probe walks each file's RIFF chunks in a Python worker, but only hands it
the first ``prefix_bytes`` of every clip. Clips whose headers run past that
prefix (a large metadata chunk ahead of the samples) are handed over whole.
Clips pass through one by one and are never held back while the worker is
busy, so memory does not grow with the table. The pass runs on the scan side,
before any shuffle, so clip bytes never travel between executors.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaani.functions import wav

PREFIX_BYTES = 4096

HEADER_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("format_tag", T.LongType()),
    T.StructField("channels", T.LongType()),
    T.StructField("sample_rate", T.LongType()),
    T.StructField("block_align", T.LongType()),
    T.StructField("bits_per_sample", T.LongType()),
    T.StructField("data_offset", T.LongType()),
    T.StructField("declared_bytes", T.LongType()),
    T.StructField("present_bytes", T.LongType()),
    T.StructField("saw_data", T.BooleanType()),
])
_ARROW_KINDS = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
HEADER_ARROW_TYPE = pa.struct([(field.name, _ARROW_KINDS[field.dataType.simpleString()]) for field in HEADER_TYPE])


def with_types(schema: str, clips: DataFrame, keep: Sequence[str]) -> str:
    """``schema`` followed by the columns of ``clips`` named by ``keep``."""
    return ", ".join([schema, *(f"`{name}` {kind}" for name, kind in clips.select(*keep).dtypes)])


def _ends_within(prefix_bytes: int) -> Column:
    """Whether the header walk over ``head`` ends without the bytes that follow it.

    Sixteen chunks are followed. A header with more of them counts as longer.
    """
    size = "conv(concat({}), 16, 10)".format(", ".join(f"hex(substring(head, int(s.at) + {i}, 1))" for i in (7, 6, 5, 4)))
    return F.expr(f"""size <= {prefix_bytes} or substring(head, 1, 4) <> X'52494646' or substring(head, 9, 4) <> X'57415645'
        or aggregate(sequence(1, 16), named_struct('at', 13L, 'fmt', false, 'done', false), (s, i) -> case
            when s.done or s.at > {prefix_bytes - 7} then named_struct('at', s.at, 'fmt', s.fmt, 'done', s.done or s.at + 7 > size)
            when s.fmt and substring(head, int(s.at), 4) = X'64617461' then named_struct('at', s.at, 'fmt', true, 'done', true)
            else named_struct('at', s.at + 8 + cast({size} as bigint) + cast({size} as bigint) % 2,
                'fmt', s.fmt or substring(head, int(s.at), 4) = X'666D7420', 'done', false) end).done""")


def with_header(clips: DataFrame, keep: Sequence[str] = (), prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """audio_path, ``size`` of ``content``, the struct ``hdr`` that describes its
    WAV header, and the columns of ``clips`` named by ``keep``.

    Fields: status ('ok', 'not_riff', 'no_data', 'bad_fmt'), format_tag,
    channels, sample_rate, block_align, bits_per_sample, data_offset (0-based
    byte offset of the samples), declared_bytes and present_bytes of the data
    chunk, and saw_data; all null without content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [None if size is None else wav.walk_header(start.as_py(), size)
                       for size, start in zip(batch.column(1).to_pylist(), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([h or {} for h in headers], HEADER_ARROW_TYPE), *batch.columns[3:]],
                ["audio_path", "size", "hdr", *keep])

    heads = clips.select("audio_path", F.length("content").cast("bigint").alias("size"),
                         F.substring("content", 1, prefix_bytes).alias("head"), "content", *keep)
    starts = heads.select("audio_path", "size", F.when(_ends_within(prefix_bytes), F.col("head")).otherwise(
        F.col("content")).alias("start"), *keep)
    return starts.mapInArrow(run, with_types(f"audio_path string, size bigint, hdr {HEADER_TYPE.simpleString()}", clips, keep))


def _readable(hdr: Column) -> Column:
    return hdr["status"] == F.lit(wav.OK)


def frames_column(hdr: Column) -> Column:
    """Whole blocks present in the data chunk; null when unreadable."""
    return F.when(_readable(hdr), F.floor(hdr["present_bytes"] / hdr["block_align"]).cast("bigint"))


def duration_column(hdr: Column) -> Column:
    """frames / sample_rate, or -1.0 for a file that cannot be read."""
    return F.when(_readable(hdr), frames_column(hdr) / hdr["sample_rate"]).otherwise(F.lit(-1.0))


def encoding_column(hdr: Column) -> Column:
    """'pcm16', 'float32', 'other' for another readable format, or 'unreadable'."""
    return (F.when(~_readable(hdr) | hdr["status"].isNull(), F.lit("unreadable"))
            .when((hdr["format_tag"] == wav.FORMAT_PCM) & (hdr["bits_per_sample"] == 16), F.lit("pcm16"))
            .when((hdr["format_tag"] == wav.FORMAT_FLOAT) & (hdr["bits_per_sample"] == 32), F.lit("float32"))
            .otherwise(F.lit("other")))


def probe_clips(clips: DataFrame, prefix_bytes: int = PREFIX_BYTES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per clip: audio_path, duration_seconds, sample_rate, channels
    and the columns of ``clips`` named by ``keep``.

    Unreadable files (empty, junk, cut before the samples, zero rate) get
    duration -1.0 and null rate and channels.
    """
    return probed(with_header(clips, keep, prefix_bytes), keep)


def probed(headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns of ``probe_clips`` from clips whose header is known as ``hdr``."""
    hdr = F.col("hdr")
    readable = _readable(hdr)
    return headers.select("audio_path",
                          duration_column(hdr).alias("duration_seconds"),
                          F.when(readable, hdr["sample_rate"]).cast("int").alias("sample_rate"),
                          F.when(readable, hdr["channels"]).cast("int").alias("channels"),
                          *keep)


def decodable_clips(clips: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """audio_path and duration_seconds of the clips whose samples can be decoded: 16-bit PCM or 32-bit float."""
    hdr = F.col("hdr")
    whole_blocks = hdr["block_align"] * 8 >= hdr["channels"] * hdr["bits_per_sample"]
    return (with_header(clips, prefix_bytes=prefix_bytes)
            .where(encoding_column(hdr).isin("pcm16", "float32") & whole_blocks)
            .select("audio_path", duration_column(hdr).alias("duration_seconds")))


def truncated_clips(clips: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """WAV files cut short: the data chunk claims more bytes than follow it,
    or the file ends before any data chunk.

    Columns: audio_path, declared_bytes (null without a data chunk),
    present_bytes (0 without one), length (content bytes).
    """
    hdr = F.col("hdr")
    riff = hdr["status"] != F.lit(wav.NOT_RIFF)
    cut_data = hdr["saw_data"] & (hdr["declared_bytes"] > hdr["present_bytes"])
    no_data = (hdr["status"] == F.lit(wav.NO_DATA)) & ~hdr["saw_data"]
    return (with_header(clips, prefix_bytes=prefix_bytes)
            .where(riff & (cut_data | no_data))
            .select("audio_path",
                    F.when(hdr["saw_data"], hdr["declared_bytes"]).cast("bigint").alias("declared_bytes"),
                    F.when(hdr["saw_data"], hdr["present_bytes"]).otherwise(F.lit(0)).cast("bigint")
                    .alias("present_bytes"),
                    F.col("size").alias("length")))


def format_inventory(clips: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """Clips, bytes and hours per (encoding, sample_rate, channels).

    Unreadable files form their own row with null rate and channels and zero
    hours. The aggregate runs partial-then-final, so only one small row per
    group and partition is shuffled.
    """
    hdr = F.col("hdr")
    readable = _readable(hdr)
    labelled = (with_header(clips, ["length"], prefix_bytes)
                .select(encoding_column(hdr).alias("encoding"),
                        F.when(readable, hdr["sample_rate"]).cast("int").alias("sample_rate"),
                        F.when(readable, hdr["channels"]).cast("int").alias("channels"),
                        "length",
                        F.when(readable, duration_column(hdr)).alias("duration_seconds")))
    return (labelled.groupBy("encoding", "sample_rate", "channels")
            .agg(F.count(F.lit(1)).alias("num_clips"),
                 F.sum("length").cast("bigint").alias("total_bytes"),
                 (F.coalesce(F.sum("duration_seconds"), F.lit(0.0)) / 3600.0).alias("hours")))


def header_table(clips: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """One narrow row per clip with everything later jobs need from its
    header: audio_path, length, encoding, sample_rate, channels,
    bits_per_sample, duration_seconds (-1.0 when unreadable), data_offset,
    declared_bytes and present_bytes of the data chunk.
    """
    hdr = F.col("hdr")
    readable = _readable(hdr)
    return (with_header(clips, prefix_bytes=prefix_bytes)
            .select("audio_path",
                    F.col("size").alias("length"),
                    encoding_column(hdr).alias("encoding"),
                    F.when(readable, hdr["sample_rate"]).cast("int").alias("sample_rate"),
                    F.when(readable, hdr["channels"]).cast("int").alias("channels"),
                    F.when(readable, hdr["bits_per_sample"]).cast("int").alias("bits_per_sample"),
                    duration_column(hdr).alias("duration_seconds"),
                    F.when(readable, hdr["data_offset"]).cast("bigint").alias("data_offset"),
                    F.when(hdr["saw_data"], hdr["declared_bytes"]).cast("bigint").alias("declared_bytes"),
                    F.when(hdr["saw_data"], hdr["present_bytes"]).cast("bigint").alias("present_bytes")))
