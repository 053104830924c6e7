"""RIFF/WAVE header walking, PCM decoding and encoding.

These are the per-clip helpers that the audio jobs call inside Arrow batches
on the executors. They only look at bytes; reading, partitioning and joining
clips is Spark's work.
"""

from __future__ import annotations

import struct

import numpy as np

# Outcome codes of a header walk.
OK = "ok"
NOT_RIFF = "not_riff"          # empty, junk, or not RIFF....WAVE
NO_DATA = "no_data"            # walked to the end without fmt + data
BAD_FMT = "bad_fmt"            # fmt chunk too short, impossible rate, zero block size
NEED_MORE = "need_more"        # the walk left the bytes handed in

# Rates are reported as 32-bit integers; a larger one is no rate.
MAX_RATE = 2**31 - 1

FORMAT_PCM = 1
FORMAT_FLOAT = 3

_HEADER_FIELDS = ("status", "format_tag", "channels", "sample_rate", "block_align",
                  "bits_per_sample", "data_offset", "declared_bytes", "present_bytes",
                  "saw_data")


def walk_header(buf: bytes, total_len: int) -> dict:
    """Walk the chunks of a WAV file.

    ``buf`` holds the first bytes of the file (possibly all of it) and
    ``total_len`` is the file's full length. Chunks are visited in order, each
    padded to an even length; the walk stops at the first ``data`` chunk that
    follows a ``fmt `` chunk. ``present_bytes`` is the data chunk's declared
    size capped by the bytes that actually follow its header. When the walk
    needs bytes beyond ``buf`` the status is ``need_more``.
    """
    out = dict.fromkeys(_HEADER_FIELDS)
    out["saw_data"] = False
    n = len(buf)
    if total_len < 12:
        out["status"] = NOT_RIFF
        return out
    if n < 12:
        out["status"] = NEED_MORE
        return out
    if buf[0:4] != b"RIFF" or buf[8:12] != b"WAVE":
        out["status"] = NOT_RIFF
        return out
    pos = 12
    have_fmt = False
    while True:
        if pos + 8 > total_len:
            out["status"] = NO_DATA
            return out
        if pos + 8 > n:
            out["status"] = NEED_MORE
            return out
        chunk_id = buf[pos:pos + 4]
        (size,) = struct.unpack_from("<I", buf, pos + 4)
        body = pos + 8
        if chunk_id == b"fmt ":
            needed = 16 if size >= 16 else 14  # the oldest headers end before the bits per sample
            if body + needed > total_len:
                out["status"] = NO_DATA
                return out
            if size < 14:
                out["status"] = BAD_FMT
                return out
            if body + needed > n:
                out["status"] = NEED_MORE
                return out
            tag, channels, rate, _byte_rate, align = struct.unpack_from("<HHIIH", buf, body)
            bits = struct.unpack_from("<H", buf, body + 14)[0] if size >= 16 else None
            out.update(format_tag=tag, channels=channels, sample_rate=rate,
                       block_align=align, bits_per_sample=bits)
            have_fmt = True
        elif chunk_id == b"data":
            out["saw_data"] = True
            out["declared_bytes"] = size
            out["present_bytes"] = max(0, min(size, total_len - body))
            out["data_offset"] = body
            if have_fmt:
                if not 0 < out["sample_rate"] <= MAX_RATE or not out["block_align"] or not out["channels"]:
                    out["status"] = BAD_FMT
                    return out
                out["status"] = OK
                return out
        pos = body + size + (size & 1)


def frames_of(header: dict) -> int | None:
    """Whole frames present in the data chunk of a readable header."""
    if header["status"] != OK:
        return None
    return header["present_bytes"] // header["block_align"]


def decode_mono(payload: bytes, encoding: str, channels: int, block_align: int) -> np.ndarray:
    """Decode whole frames of a data payload and average the channels.

    PCM16 values are scaled by 1/32768; float32 values are taken as stored.
    """
    width = 2 if encoding == "pcm16" else 4
    if block_align < channels * width:
        raise ValueError(f"block align {block_align} too small for {channels} x {width} bytes")
    frames = len(payload) // block_align
    if frames == 0:
        return np.zeros(0, dtype=np.float32)
    raw = np.frombuffer(payload, dtype=np.uint8, count=frames * block_align)
    raw = raw.reshape(frames, block_align)[:, : channels * width]
    dtype = "<i2" if encoding == "pcm16" else "<f4"
    values = np.ascontiguousarray(raw).view(dtype).reshape(frames, channels)
    if encoding == "pcm16":
        mono = values.astype(np.float64).mean(axis=1) / 32768.0
    else:
        mono = values.astype(np.float64).mean(axis=1)
    return mono.astype(np.float32)


def encode_pcm16(samples: np.ndarray, sample_rate: int) -> bytes:
    """Encode mono float samples in [-1, 1] as a 16-bit PCM WAV file.

    Values are scaled by 32768, rounded to nearest and clipped to the int16
    range, so decoding returns each sample within 1/32768.
    """
    pcm = np.clip(np.rint(np.asarray(samples, dtype=np.float64) * 32768.0), -32768, 32767)
    data = pcm.astype("<i2").tobytes()
    fmt = struct.pack("<HHIIHH", FORMAT_PCM, 1, sample_rate, sample_rate * 2, 2, 16)
    body = b"WAVE" + b"fmt " + struct.pack("<I", len(fmt)) + fmt
    body += b"data" + struct.pack("<I", len(data)) + data
    if len(data) & 1:
        body += b"\x00"
    return b"RIFF" + struct.pack("<I", len(body)) + body
