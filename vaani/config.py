"""Preprocessing limits, read from a mapping or a YAML/JSON file."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any, Mapping

REQUIRED_COLUMNS = ("audio_path", "text", "language", "split")
KEY_COLUMNS = REQUIRED_COLUMNS
VALID_SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class PreprocessConfig:
    """Limits applied by the manifest cleaning and duration filters.

    Bounds are inclusive. Languages are compared after lower-casing.
    """

    allowed_languages: tuple[str, ...] = ("te", "hi", "en")
    min_duration_seconds: float = 0.5
    max_duration_seconds: float = 30.0
    text_min_chars: int = 1
    text_max_chars: int = 300
    target_sample_rate: int = 16000
    valid_splits: tuple[str, ...] = field(default=VALID_SPLITS)

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any] | None) -> "PreprocessConfig":
        values = dict(values or {})
        known = {f.name for f in fields(cls)}
        kwargs = {k: v for k, v in values.items() if k in known}
        for key in ("allowed_languages", "valid_splits"):
            if key in kwargs:
                kwargs[key] = tuple(kwargs[key])
        return cls(**kwargs)

    @classmethod
    def from_file(cls, path: str) -> "PreprocessConfig":
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith((".yaml", ".yml")):
            import yaml

            return cls.from_mapping(yaml.safe_load(text))
        return cls.from_mapping(json.loads(text))
