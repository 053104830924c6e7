import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vaani.operators import audio, probe
from vaani.functions import wav
from wavgen import wav_bytes


def test_plain_header():
    b = wav_bytes(np.arange(100, dtype=np.int16), rate=8000)
    h = wav.walk_header(b, len(b))
    assert h["status"] == wav.OK
    assert (h["sample_rate"], h["channels"], h["block_align"]) == (8000, 1, 2)
    assert wav.frames_of(h) == 100


def test_odd_sized_chunk_is_padded_before_data():
    b = wav_bytes(np.zeros((10, 2), dtype=np.int16), channels=2, extra_chunks=[(b"LIST", b"abc")])
    h = wav.walk_header(b, len(b))
    assert h["status"] == wav.OK and wav.frames_of(h) == 10


def test_cut_short_caps_frames_by_bytes_present():
    b = wav_bytes(np.zeros(1000, dtype=np.int16), cut_to=44 + 301)
    h = wav.walk_header(b, len(b))
    assert h["declared_bytes"] == 2000 and h["present_bytes"] == 301
    assert wav.frames_of(h) == 150


@pytest.mark.parametrize("blob", [b"", b"RIFF", b"\x00" * 64, b"RIFF\x00\x00\x00\x00WAVEfmt "])
def test_unreadable(blob):
    assert wav.walk_header(blob, len(blob))["status"] != wav.OK


def test_prefix_too_short_asks_for_more():
    b = wav_bytes(np.zeros(10, dtype=np.int16), extra_chunks=[(b"LIST", b"x" * 5000)])
    assert wav.walk_header(b[:4096], len(b))["status"] == wav.NEED_MORE
    assert wav.walk_header(b, len(b))["status"] == wav.OK


def test_decode_stereo_mean_and_float():
    frames = np.array([[100, 300], [-32768, 32767]], dtype=np.int16)
    b = wav_bytes(frames, channels=2)
    h = wav.walk_header(b, len(b))
    payload = b[h["data_offset"]:h["data_offset"] + h["present_bytes"]]
    got = wav.decode_mono(payload, "pcm16", 2, 4)
    assert np.allclose(got, frames.astype(np.float64).mean(axis=1) / 32768.0)
    f = np.array([0.5, -0.25, 1.5], dtype=np.float32)
    b = wav_bytes(f, fmt=3, bits=32)
    h = wav.walk_header(b, len(b))
    payload = b[h["data_offset"]:]
    assert np.array_equal(wav.decode_mono(payload, "float32", 1, 4), f)


def test_encode_round_trip_within_one_step():
    x = np.linspace(-0.95, 0.95, 999).astype(np.float32)
    b = wav.encode_pcm16(x, 22050)
    h = wav.walk_header(b, len(b))
    assert h["status"] == wav.OK and wav.frames_of(h) == 999 and h["sample_rate"] == 22050
    y = wav.decode_mono(b[h["data_offset"]:h["data_offset"] + h["present_bytes"]], "pcm16", 1, 2)
    assert np.abs(y - x).max() <= 1 / 32768


_CHUNK_IDS = st.sampled_from([b"fmt ", b"data", b"LIST", b"junk", b"fact"])


@st.composite
def riff_like(draw):
    """Byte strings shaped like WAV files: random chunks, sizes that may
    overrun the file, and optional truncation or junk (made up for the test)."""
    body = b"WAVE"
    for _ in range(draw(st.integers(0, 5))):
        cid = draw(_CHUNK_IDS)
        if cid == b"fmt ":
            payload = struct.pack("<HHIIHH", draw(st.sampled_from([1, 3, 0xFFFE])), draw(st.integers(0, 3)),
                                      draw(st.integers(0, 48000)), 0, draw(st.integers(0, 8)),
                                      draw(st.sampled_from([8, 16, 24, 32])))
        else:
            payload = draw(st.binary(max_size=40))
        declared = len(payload) + draw(st.integers(-2, 3)) * draw(st.integers(0, 1))
        body += cid + struct.pack("<I", max(declared, 0)) + payload + (b"\x00" if len(payload) % 2 else b"")
    blob = b"RIFF" + struct.pack("<I", len(body)) + body
    if draw(st.booleans()):
        blob = blob[: draw(st.integers(0, len(blob)))]
    if draw(st.integers(0, 9)) == 0:
        blob = draw(st.binary(max_size=64))
    return blob


@settings(max_examples=400, deadline=None)
@given(riff_like(), st.integers(0, 200))
def test_prefix_walk_agrees_with_full_walk(blob, k):
    full = wav.walk_header(blob, len(blob))
    assert full["status"] != wav.NEED_MORE
    part = wav.walk_header(blob[:k], len(blob))
    if part["status"] != wav.NEED_MORE:
        assert part == full
    if full["status"] == wav.OK:
        assert 0 <= full["present_bytes"] <= full["declared_bytes"]
        assert full["data_offset"] + full["present_bytes"] <= len(blob)


def _file(rate: int, fmt_size: int = 16) -> bytes:
    fmt = struct.pack("<HHIIHH", 1, 1, rate, 0, 2, 16)[:fmt_size]
    body = b"WAVEfmt " + struct.pack("<I", fmt_size) + fmt + b"data" + struct.pack("<I", 8) + bytes(8)
    return b"RIFF" + struct.pack("<I", len(body)) + body


def test_extreme_headers_do_not_fail_the_job(spark):
    files = {"zero": _file(0), "one": _file(1), "large": _file(2**31), "largest": _file(2**32 - 1), "short": _file(8000, 14)}
    clips = spark.createDataFrame(list(files.items()), "audio_path string, content binary")
    probed = probe.probe_clips(clips)
    found = {r.audio_path: (r.duration_seconds, r.sample_rate) for r in probed.collect()}
    assert found == {"zero": (-1.0, None), "one": (4.0, 1), "large": (-1.0, None), "largest": (-1.0, None), "short": (0.0005, 8000)}
    assert {r.audio_path: r.error is None for r in audio.decode_waveforms(clips).collect()}["large"] is False


def test_headers_are_walked_once(spark):
    clips = spark.createDataFrame([("a", _file(8000))], "audio_path string, content binary")
    plan = probe.probe_clips(clips)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan  # which would hold the clips back


def test_long_headers_are_walked_to_their_end(spark):
    def clip(*chunks):
        body = b"WAVE" + b"".join(name + struct.pack("<I", len(data)) + data + bytes(len(data) % 2) for name, data in chunks)
        return b"RIFF" + struct.pack("<I", len(body)) + body

    fmt, data = (b"fmt ", struct.pack("<HHIIHH", 1, 1, 8000, 0, 2, 16)), (b"data", bytes(16))
    clips = [clip(fmt, data), clip((b"JUNK", bytes(7)), fmt, data), clip(fmt, (b"LIST", bytes(201)), data), clip(data, fmt, data),
             clip(data, (b"LIST", bytes(90)), fmt, data), clip(*[(b"note", b"x")] * 40, fmt, data), clip(fmt, (b"LIST", bytes(99))),
             clip(fmt, (b"LIST", bytes(20)))[:50], clip(fmt, data)[:30], b"RIFF", b"", b"\xff" * 300, None]
    rows = spark.createDataFrame([(str(i), content) for i, content in enumerate(clips)], "audio_path string, content binary")
    nothing = dict.fromkeys(probe.HEADER_TYPE.fieldNames())
    for prefix in (12, 64, 100, 4096):
        found = {int(r.audio_path): r.hdr.asDict() for r in probe.with_header(rows, prefix_bytes=prefix).collect()}
        assert found == {i: nothing if c is None else wav.walk_header(c, len(c)) for i, c in enumerate(clips)}
