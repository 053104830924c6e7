"""Build WAV bytes for tests: valid, multi-chunk, float, cut short, junk."""

import struct

import numpy as np


def wav_bytes(samples, rate=16000, channels=1, fmt=1, bits=16, extra_chunks=(), declared_data=None,
              cut_to=None):
    """samples: int16 (fmt 1) or float32 (fmt 3) array of shape (frames, channels)."""
    arr = np.asarray(samples)
    if arr.ndim == 1:
        arr = arr[:, None]
    data = arr.astype("<i2" if fmt == 1 else "<f4").tobytes()
    align = channels * bits // 8
    fmt_chunk = struct.pack("<HHIIHH", fmt, channels, rate, rate * align, align, bits)
    body = b"WAVE" + b"fmt " + struct.pack("<I", len(fmt_chunk)) + fmt_chunk
    for cid, payload in extra_chunks:
        body += cid + struct.pack("<I", len(payload)) + payload + (b"\x00" if len(payload) % 2 else b"")
    size = len(data) if declared_data is None else declared_data
    body += b"data" + struct.pack("<I", size) + data
    out = b"RIFF" + struct.pack("<I", len(body)) + body
    return out[:cut_to] if cut_to is not None else out
