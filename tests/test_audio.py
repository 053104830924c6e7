import numpy as np
import pytest

from vaani.functions import dsp
from vaani.operators import audio as A
from wavgen import wav_bytes


@pytest.fixture(scope="module")
def clips(spark):
    t = np.arange(16000) / 16000
    tone = (0.25 * 32767 * np.sin(2 * np.pi * 440 * t)).astype(np.int16)
    stereo = np.stack([np.full(100, 1000), np.full(100, 3000)], axis=1).astype(np.int16)
    rows = [("tone.wav", wav_bytes(tone)),
            ("stereo.wav", wav_bytes(stereo, rate=8000, channels=2, extra_chunks=[(b"LIST", b"odd")])),
            ("silent.wav", wav_bytes(np.zeros(50, dtype=np.int16))),
            ("float.wav", wav_bytes(np.array([0.5, -1.0, 0.0005], dtype=np.float32), fmt=3, bits=32)),
            ("zero.wav", wav_bytes(np.zeros(0, dtype=np.int16))),
            ("junk.flac", b"\x00\x01garbage"),
            ("cut.wav", wav_bytes(np.ones(100, dtype=np.int16), cut_to=44 + 51))]
    return spark.createDataFrame(rows, "audio_path string, content binary")


def test_decode(clips):
    got = {r.audio_path: r for r in A.decode_waveforms(clips).collect()}
    assert got["stereo.wav"].samples == [2000 / 32768] * 100 and got["stereo.wav"].sample_rate == 8000
    assert got["float.wav"].samples == pytest.approx([0.5, -1.0, 0.0005])
    assert got["zero.wav"].samples == [] and got["zero.wav"].error is None
    assert got["junk.flac"].samples is None and got["junk.flac"].error
    assert len(got["cut.wav"].samples) == 25
    assert abs(sum(abs(v) for v in got["tone.wav"].samples) * 32768 - np.abs(
        (0.25 * 32767 * np.sin(2 * np.pi * 440 * np.arange(16000) / 16000)).astype(np.int16)).sum()) < 1


def test_peak_normalize_law(clips):
    got = {r.audio_path: r for r in A.peak_normalize(clips).collect()}
    assert "junk.flac" not in got
    assert max(abs(v) for v in got["tone.wav"].samples) == pytest.approx(0.95, abs=1e-6)
    assert got["silent.wav"].peak_before == 0 and set(got["silent.wav"].samples) == {0.0}


def test_levels(clips):
    got = {r.audio_path: r for r in A.level_stats(clips).collect()}
    assert got["float.wav"].clipped_samples == 1 and got["float.wav"].silent_fraction == pytest.approx(1 / 3)
    assert got["silent.wav"].is_silent and got["zero.wav"].silent_fraction is None and got["zero.wav"].rms == 0


def test_encode_round_trip(clips, spark):
    enc = A.encode_normalized(clips)
    again = A.decode_waveforms(enc.select("audio_path", "content")).collect()
    norm = {r.audio_path: r.samples for r in A.peak_normalize(clips).collect()}
    for r in again:
        assert r.error is None and len(r.samples) == len(norm[r.audio_path])
        if r.samples:
            assert np.abs(np.array(r.samples) - np.array(norm[r.audio_path])).max() <= 1 / 32768 + 1e-7


def test_resample_keeps_tone_and_suppresses_alias():
    t = np.arange(44100) / 44100
    y = dsp.resample(np.sin(2 * np.pi * 440 * t), 44100, 16000)
    assert y.size == 16000
    ideal = np.sin(2 * np.pi * 440 * np.arange(16000) / 16000)
    assert np.abs(y[500:-500] - ideal[500:-500]).max() < 1e-3
    alias = dsp.resample(np.sin(2 * np.pi * 9000 * t), 44100, 16000)
    assert np.sqrt(np.mean(alias[500:-500] ** 2)) < 0.02


@pytest.mark.parametrize("rate", [8000, 22050, 44101, 48000])
@pytest.mark.parametrize("size", [1, 700])
def test_resampled_values_match_the_kernel(rate, size):
    x = np.random.default_rng(rate).uniform(-1, 1, size)
    cutoff = min(1, 16000 / rate)
    t = np.arange(-(-size * 16000 // rate))[:, None] * rate / 16000 - np.arange(size)
    window = np.i0(8.6 * np.sqrt(np.maximum(0, 1 - (t * cutoff / 16) ** 2))) / np.i0(8.6) * (abs(t) <= 16 / cutoff)
    direct = (cutoff * np.sinc(cutoff * t) * window) @ x
    assert np.abs(dsp.resample(x, rate) - direct).max() < 1e-5


def test_log_mel_matches_direct_dft():
    rng = np.random.default_rng(3)
    x = rng.standard_normal(16000).astype(np.float32) * 0.1
    feats = dsp.log_mel(x)
    assert feats.shape == (80, 3000)
    padded = np.pad(np.concatenate([x, np.zeros(480000 - x.size)]).astype(np.float64), 200, mode="reflect")
    frame = padded[160 * 10: 160 * 10 + 400] * (0.5 - 0.5 * np.cos(2 * np.pi * np.arange(400) / 400))
    k = np.arange(201)[:, None]
    dft = (frame[None, :] * np.exp(-2j * np.pi * k * np.arange(400)[None, :] / 400)).sum(axis=1)
    mel = dsp.mel_filters() @ (np.abs(dft) ** 2)
    direct = np.log10(np.maximum(mel, 1e-10))
    raw = feats[:, 10] * 4 - 4
    floor = raw.min()
    assert np.allclose(np.maximum(direct, floor), raw, atol=1e-4)
