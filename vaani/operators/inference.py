"""Batch transcription with a caller-supplied speech model.

A model factory is called once per task inside the Python worker. The model
it returns turns 16 kHz waveforms into text, so features and vocabulary are
its own. Clips are decoded, resampled and transcribed in one Arrow pass,
``batch_size`` clips at a time.
"""

from __future__ import annotations

from itertools import groupby
from typing import Callable, Iterator, Protocol, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaani.operators.audio import ROWS_PER_OUTPUT_BATCH, resampled_clips


class SpeechModel(Protocol):
    def __call__(self, waveforms: Sequence[np.ndarray]) -> Sequence[str]:
        """Mono float samples at 16 kHz -> one text per clip."""


ModelFactory = Callable[[], SpeechModel]


class FrameModel:
    """A one-layer model: filters over 25 ms frames, then a token for each frame.

    Repeated tokens count once; only tokens of kind 'text' are written.
    """

    def __init__(self, filters: list, tokens: list):
        self.taps = np.array([f["taps"] for f in filters], dtype=np.float32).T
        self.bias = np.array([f["bias"] for f in filters], dtype=np.float32)
        self.weights = np.array([t["weights"] for t in tokens], dtype=np.float32).T
        self.token_bias = np.array([t["bias"] for t in tokens], dtype=np.float32)
        self.pieces = [t["piece"] if t["kind"] == "text" else "" for t in tokens]

    def __call__(self, waveforms: Sequence[np.ndarray]) -> list[str]:
        width = len(self.taps)
        texts = []
        for x in waveforms:
            frames = np.pad(x, (0, -len(x) % width)).reshape(-1, width).astype(np.float32)
            hidden = np.maximum(frames @ self.taps + self.bias, 0)
            best = (hidden @ self.weights + self.token_bias).argmax(axis=1)
            texts.append("".join(self.pieces[token] for token, _ in groupby(best)))
        return texts


def frame_model(filters: DataFrame, tokens: DataFrame) -> ModelFactory:
    """A factory of the model that two tables describe: ``filters`` (filter_id,
    taps, bias) and ``tokens`` (token_id, piece, kind, weights, bias). They are
    the weights of one small model, so they travel with the job."""
    layers = [[row.asDict() for row in table.orderBy(key).collect()]
              for table, key in ((filters, "filter_id"), (tokens, "token_id"))]
    return lambda: FrameModel(*layers)


def transcribe(clips: DataFrame, model_factory: ModelFactory, run_id: str, batch_size: int = 8) -> DataFrame:
    """One prediction per clip: run_id, audio_path, prediction.

    Unreadable clips get a null prediction (a failed decode).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_OUTPUT_BATCH):
                part = batch.slice(start, ROWS_PER_OUTPUT_BATCH)
                texts: list[str | None] = [None] * part.num_rows
                readable = resampled_clips(part)
                for first in range(0, len(readable), batch_size):
                    chosen = readable[first:first + batch_size]
                    for (row, *_), text in zip(chosen, model([samples for *_, samples in chosen])):
                        texts[row] = text
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run_id] * part.num_rows, pa.string()), part.column("audio_path"),
                     pa.array(texts, pa.string())], names=["run_id", "audio_path", "prediction"])

    return clips.select("audio_path", "content").mapInArrow(
        run, "run_id string, audio_path string, prediction string")


def clips_for(references: DataFrame, clips: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """The clips named by ``references``: a semi join on path, so each clip
    is decoded once however many transcripts name it.

    Adaptive execution broadcasts the path list when it is small. When it
    is not, clip bytes must be shuffled, and ``candidates`` (a superset of
    the wanted paths that is a plain filter over a table scan, such as raw
    manifest rows of the split) lets Spark's runtime bloom filter prune the
    clip scan before that shuffle; the exact paths are then applied on the
    already partitioned rows.
    """
    wanted = references.select("audio_path").distinct()
    if candidates is not None:
        clips = clips.join(candidates.select("audio_path"), "audio_path", "left_semi")
    return clips.join(wanted, "audio_path", "left_semi")


def evaluation_summary(errors: DataFrame) -> DataFrame:
    """split, num_samples, wer, cer from per-utterance counts."""
    return (errors.groupBy("split")
            .agg(F.count(F.lit(1)).alias("num_samples"),
                 F.try_divide(F.sum("word_edits").cast("double"), F.sum("ref_words")).alias("wer"),
                 F.try_divide(F.sum("char_edits").cast("double"), F.sum("ref_chars")).alias("cer")))
