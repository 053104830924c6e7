"""Named jobs that prepare training inputs and run models over clips."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaani.config import KEY_COLUMNS
from vaani.operators import labels as L
from vaani.operators import inference as I
from vaani.operators import manifest as M
from vaani.operators import probe as P
from vaani.operators import scoring as SC
from vaani.operators.audio import log_mel_features, resample_waveforms
from vaani.plans.corpus import processed_manifest
from vaani.session import scratch_path
from vaani.sources import sinks
from vaani.sources import tables as io


def collate_label_batches(spark: SparkSession, root: str, split: str = "train", batch_size: int = 4,
                          bos_id: int = L.BOS_ID) -> DataFrame:
    """Token labels of one split in padded batches, as the trainer sees them."""
    return L.collate_batches(io.read_token_labels(spark, root), split, batch_size, bos_id).drop("stripped")


def label_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Label lengths per split, with sequences over the generation cap or without the start id."""
    return L.label_length_stats(io.read_token_labels(spark, root))


def label_padding_waste(spark: SparkSession, root: str, batch_size: int = 4) -> DataFrame:
    """Share of padding in collated train and validation batches."""
    labels = io.read_token_labels(spark, root)
    collated = [L.collate_batches(labels, split, batch_size).withColumn("split", F.lit(split))
                for split in ("train", "validation")]
    return L.padding_waste(collated[0].unionByName(collated[1]))


def label_manifest_consistency(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Token label examples that no longer match the processed manifest."""
    return L.stale_labels(io.read_token_labels(spark, root), io.read_manifest_rows(spark, root),
                          processed_manifest(spark, root, reuse=True, probe_table=probe_table))


def tokenize_transcripts(spark: SparkSession, root: str, probe_table: str | None = None) -> DataFrame:
    """Token ids with start and end ids for every processed transcript."""
    processed = processed_manifest(spark, root, probe_table=probe_table)
    return processed.select(*KEY_COLUMNS, L.tokenize("text").alias("labels"))


def decode_token_labels(spark: SparkSession, root: str) -> DataFrame:
    """Text of each token label sequence, masks and special ids removed, with
    the number of ids that the vocabulary does not hold."""
    return io.read_token_labels(spark, root).select(
        "example_id", "audio_path", "split", L.decode_labels("labels").alias("text"),
    ).withColumn("unknown_ids", F.regexp_count("text", F.lit("<id:[0-9]+>")))


def split_candidates(spark: SparkSession, root: str, *splits: str) -> DataFrame:
    """Raw manifest rows whose lower-cased split matches: a superset of the
    splits' processed rows that is a plain filter over the manifest scan."""
    return io.read_manifest_rows(spark, root).where(F.lower("split").isin(*splits))


def utterance_id(cols=KEY_COLUMNS):
    """A stable key for a manifest row: SHA-256 of its four key columns as JSON."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def prepare_training_examples(spark: SparkSession, root: str, split: str = "train",
                              max_samples: int | None = None, tokenizer: L.TokenizerFactory | None = None,
                              start_ids: Sequence[int] = (), end_ids: Sequence[int] = (),
                              probe_table: str | None = None) -> DataFrame:
    """Model inputs for a split: utterance_id, log-mel features and labels.

    A caller's ``tokenizer`` gives the labels its own ids, unshifted, between
    ``start_ids`` (start, language and task, as the model expects them) and
    ``end_ids``. Without one, labels are those of ``tokenize_transcripts``.

    Labels are made from the (small) manifest rows and joined to the clips
    before features are computed, so that no feature matrix is shuffled; a
    clip with two transcripts gives two examples. Only the key, features and
    labels are kept.
    """
    rows = processed_manifest(spark, root, reuse=True, probe_table=probe_table).where(F.col("split") == split)
    if max_samples:
        rows = rows.orderBy("audio_path", "text", "language").limit(max_samples)
    labels = L.own_ids("text", tokenizer, start_ids, end_ids) if tokenizer else L.tokenize("text")
    labelled = rows.select("audio_path", utterance_id().alias("utterance_id"), labels.alias("labels"))
    clips = io.read_clip_audio(spark, root).join(
        split_candidates(spark, root, split).select("audio_path"), "audio_path", "left_semi")
    return (log_mel_features(clips.join(labelled, "audio_path"), keep=["utterance_id", "labels"])
            .select("utterance_id", F.col("features").alias("input_features"), "n_mels", "n_frames", "labels"))


def stored_vocabulary(tokens: DataFrame) -> tuple[L.PieceTokenizer, dict[str, int]]:
    """The tokenizer that a table of token_id, piece and kind describes, and
    the ids of its special tokens by kind. A model's vocabulary is bounded by
    its output layer, so it travels with the job."""
    pieces = tokens.select("kind", "piece", "token_id").collect()
    special = {t.kind: t.token_id for t in pieces if t.kind != "text"}
    return L.PieceTokenizer({t.piece: t.token_id for t in pieces if t.kind == "text"}, special["unknown"]), special


@dataclass(frozen=True)
class FinetuningRun:
    """A planned run: its splits, and the ids that tell the model language and task."""

    name: str
    prefix: tuple[int, ...]
    train_split: str = "train"
    eval_split: str = "validation"


FINETUNING_RUNS = (FinetuningRun("multilingual", (1010,)), FinetuningRun("te", (1001, 1010)),
                   FinetuningRun("hi", (1002, 1010)), FinetuningRun("en", (1003, 1010)))


def prepare_finetuning_runs(spark: SparkSession, root: str, runs: Sequence[FinetuningRun] = FINETUNING_RUNS,
                            vocabulary: DataFrame | None = None) -> DataFrame:
    """The examples of every planned run, labelled in the model's own token ids.

    Labels are the start id, the run's prefix, the text's ids and the end id;
    nothing is shifted, padded or cut. Each transcript is encoded once for all
    runs, and clips that cannot be decoded give no examples. ``vocabulary`` is
    by default the one stored under ``root``.
    """
    tokenizer, special = stored_vocabulary(
        vocabulary if vocabulary is not None else io.read_table(spark, root, "model_tokens"))
    rows = M.preprocess(io.read_manifest_rows(spark, root), P.decodable_clips(io.read_clip_audio(spark, root)))
    wanted = F.array(*[
        F.struct(F.lit(run.name).alias("run_name"), F.lit(role).alias("role"), F.lit(split).alias("split"),
                 F.array(*map(F.lit, run.prefix)).cast("array<bigint>").alias("prefix"))
        for run in runs for role, split in (("train", run.train_split), ("eval", run.eval_split))])
    encoded = rows.where(F.col("split").isin([split for run in runs for split in (run.train_split, run.eval_split)])
                         ).select(*KEY_COLUMNS, L.own_ids("text", lambda: tokenizer).alias("ids"))
    labels = F.concat(F.array(F.lit(special["start"])), "run.prefix", "ids", F.array(F.lit(special["end"])))
    return (encoded.withColumn("run", F.explode(F.filter(wanted, lambda run: run["split"] == F.col("split"))))
            .select("run.run_name", "run.role", *KEY_COLUMNS, labels.cast("array<bigint>").alias("labels"))
            .withColumn("num_tokens", F.size("labels").cast("bigint")))


def build_training_batches(spark: SparkSession, root: str, split: str = "train", batch_size: int = 4,
                           vocabulary: DataFrame | None = None, output_path: str | None = None,
                           probe_table: str | None = None) -> DataFrame:
    """Batches ready for a trainer: 16 kHz samples beside padded labels in the
    vocabulary of the model to be trained, written as Parquet.

    ``vocabulary`` (token_id, piece, kind: 'text', 'start', 'end' or
    'unknown') is by default the one stored under ``root``. Examples are
    ordered by audio_path, text and language; unknown_chars counts the code
    points of a text that the vocabulary cannot write. Ranking and padding
    handle narrow rows; the samples join them at the end.
    """
    tokenizer, special = stored_vocabulary(
        vocabulary if vocabulary is not None else io.read_table(spark, root, "model_tokens"))
    key = ["audio_path", "text", "language"]
    rows = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split") == split)
    labelled = rows.select(*key, L.tokenize("text", bos_id=special["start"], eos_id=special["end"], offset=0,
                                            tokenizer=lambda: tokenizer).alias("labels"))
    clips = io.read_clip_audio(spark, root).join(
        split_candidates(spark, root, split).select("audio_path"), "audio_path", "left_semi")
    examples_path = scratch_path(spark, "resampled_examples")
    (resample_waveforms(clips.join(labelled, "audio_path"), keep=["text", "language", "labels"])
     .select(*key, "labels", "samples").write.parquet(examples_path))
    examples = spark.read.parquet(examples_path)
    ranked = L.assign_batches(
        examples.select(*key, "labels", F.struct(*key).alias("position"),
                        F.size(F.filter("labels", lambda i: i == special["unknown"])).cast("bigint")
                        .alias("unknown_chars")), batch_size, "position")
    path = output_path or scratch_path(spark, "training_batches")
    (L.pad_and_strip(ranked, special["start"]).join(examples.select(*key, "samples"), key)
     .select("batch_id", "slot", *key, "samples", F.col("labels").cast("array<bigint>").alias("labels"),
             "unknown_chars")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def stored_model(spark: SparkSession, root: str) -> I.ModelFactory:
    """The speech model whose weights and vocabulary lie under ``root``."""
    return I.frame_model(io.read_table(spark, root, "model_filters"), io.read_table(spark, root, "model_tokens"))


def transcribe_clips(spark: SparkSession, root: str, split: str = "test", model_factory: I.ModelFactory | None = None,
                     run_id: str = "candidate", probe_table: str | None = None) -> DataFrame:
    """Every clip of a split through a model, by default the one stored under
    ``root``: one prediction per clip and run."""
    refs = processed_manifest(spark, root, probe_table=probe_table).where(F.col("split") == split)
    clips = I.clips_for(refs, io.read_clip_audio(spark, root), split_candidates(spark, root, split))
    return I.transcribe(clips, model_factory or stored_model(spark, root), run_id)


def evaluate_split_with_model(spark: SparkSession, root: str, split: str = "test",
                              model_factory: I.ModelFactory | None = None, run_id: str = "candidate",
                              output_path: str | None = None, probe_table: str | None = None) -> DataFrame:
    """Transcribe one split with a model and score it: split, num_samples,
    wer, cer, also written as JSON to ``output_path``.

    Predictions (one short row per clip) are checkpointed before pairing,
    so the model runs once per clip even though pairing reads them twice.
    """
    refs = processed_manifest(spark, root, reuse=True, probe_table=probe_table).where(F.col("split") == split)
    clips = I.clips_for(refs, io.read_clip_audio(spark, root), split_candidates(spark, root, split))
    preds = I.transcribe(clips, model_factory or stored_model(spark, root), run_id).checkpoint()
    return written_metrics(spark, I.evaluation_summary(SC.utterance_errors(SC.pair_predictions(refs, preds))),
                           output_path or scratch_path(spark, "split_metrics"))


def written_metrics(spark: SparkSession, metrics: DataFrame, path: str) -> DataFrame:
    """``metrics`` as JSON lines in ``path``, replacing earlier output, read back."""
    sinks.write_json_lines(metrics, path)
    return spark.read.schema(metrics.schema).json(path)


def evaluate_candidate_model(spark: SparkSession, root: str, model_factory: I.ModelFactory | None = None,
                             run_id: str = "candidate", output_path: str | None = None,
                             probe_table: str | None = None) -> DataFrame:
    """Judge a model before release: its error rates on the held-out splits
    beside those of all registered runs, ranked by WER and written as JSON."""
    held_out = ("validation", "test")
    refs = processed_manifest(spark, root, reuse=True, probe_table=probe_table).where(F.col("split").isin(*held_out))
    clips = I.clips_for(refs, io.read_clip_audio(spark, root), split_candidates(spark, root, *held_out))
    preds = I.transcribe(clips, model_factory or stored_model(spark, root), run_id).checkpoint()
    runs = io.read_hypotheses(spark, root).select(*preds.columns).unionByName(preds)
    rates = SC.error_rates(SC.utterance_errors(SC.pair_predictions(refs, runs)), ["run_id", "split"])
    # One row per run and split, so the ranking window is small.
    rank = F.rank().over(Window.partitionBy("split").orderBy(F.asc_nulls_last("wer")))
    ranked = rates.select("run_id", "split", "num_samples", "wer", "cer",
                          F.when(F.col("wer").isNotNull(), rank).alias("wer_rank"))
    return written_metrics(spark, ranked, output_path or scratch_path(spark, "candidate_metrics"))
