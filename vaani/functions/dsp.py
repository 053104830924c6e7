"""Signal helpers run on executors inside Arrow batches: resampling and
log-mel features. NumPy only.

Feature settings follow the published description of the model's front end
(Radford et al. 2022): 16 kHz input, 25 ms windows (400 samples), 10 ms hop
(160 samples), 80 mel channels, 30-second segments. The remaining choices
are ours: periodic Hann window, centred frames with reflected edges and the
last frame dropped, power spectrum, area-normalised Slaney mel filters over
0-8 kHz, log10 floored at 1e-10 and at the clip's maximum minus 8, then
(x + 4) / 4.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

SAMPLE_RATE = 16000
N_FFT = 400
HOP = 160
N_MELS = 80
SEGMENT_SECONDS = 30


def _kaiser_sinc(t: np.ndarray, cutoff: float, half_width: float, beta: float) -> np.ndarray:
    """Low-pass kernel: cutoff * sinc(cutoff * t) under a Kaiser window."""
    x = np.clip(t / half_width, -1.0, 1.0)
    window = np.i0(beta * np.sqrt(1.0 - x * x)) / np.i0(beta)
    window[np.abs(t) > half_width] = 0.0
    return cutoff * np.sinc(cutoff * t) * window


@lru_cache(maxsize=16)
def _polyphase(source_rate: int, target_rate: int, zero_crossings: int, beta: float):
    """Kernel table for a rate pair: one row of taps per output phase."""
    g = math.gcd(source_rate, target_rate)
    up, down = target_rate // g, source_rate // g
    cutoff = min(1.0, target_rate / source_rate)
    half_width = zero_crossings / cutoff
    span = int(math.ceil(half_width))
    offsets = np.arange(-span, span + 1)
    frac = np.arange(up) / up
    table = _kaiser_sinc(frac[:, None] - offsets[None, :], cutoff, half_width, beta).astype(np.float32)
    return up, down, span, table


def resample(x: np.ndarray, source_rate: int, target_rate: int = SAMPLE_RATE,
             zero_crossings: int = 16, beta: float = 8.6, block: int = 64) -> np.ndarray:
    """Band-limited rate conversion by windowed-sinc interpolation.

    The output has ceil(len(x) * target / source) samples; output j sits at
    input position j * source / target. When lowering the rate the kernel's
    cutoff moves down to the new Nyquist frequency, which suppresses
    aliasing. Output phases recur in cycles, so ``block`` neighbouring
    outputs of every cycle are one product of the input, cut into windows a
    cycle apart, with a matrix of their kernels. Equal rates return the
    input unchanged.
    """
    x = np.asarray(x, dtype=np.float32)
    if source_rate == target_rate or x.size == 0:
        return x.copy()
    up, down, span, table = _polyphase(source_rate, target_rate, zero_crossings, beta)
    n_out = -(-x.size * target_rate // source_rate)
    repeats = -(-block // up)  # short cycles are joined until they fill a block
    cycle_out, cycle_in, taps = up * repeats, down * repeats, table.shape[1]
    cycles = -(-n_out // cycle_out)
    padded = np.zeros(cycles * cycle_in + taps, np.float32)
    padded[span:span + x.size] = x
    out = np.empty((cycles, cycle_out), np.float32)
    for first in range(0, min(cycle_out, n_out), block):
        places = np.arange(first, min(first + block, cycle_out))
        base, phase = np.divmod(places * down, up)
        start, base = base[0], base - base[0]
        kernels = np.zeros((base[-1] + taps, places.size), np.float32)
        kernels[base[:, None] + np.arange(taps), np.arange(places.size)[:, None]] = table[phase]
        windows = np.lib.stride_tricks.sliding_window_view(padded[start:], len(kernels))[::cycle_in][:cycles]
        out[:, first:first + places.size] = np.ascontiguousarray(windows) @ kernels
    return out.reshape(-1)[:n_out]


def _hz_to_mel(f: np.ndarray) -> np.ndarray:
    f = np.asarray(f, dtype=np.float64)
    linear = 3.0 * f / 200.0
    log_part = 15.0 + np.log(np.maximum(f, 1e-10) / 1000.0) / (math.log(6.4) / 27.0)
    return np.where(f >= 1000.0, log_part, linear)


def _mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    linear = 200.0 * m / 3.0
    log_part = 1000.0 * np.exp((math.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m >= 15.0, log_part, linear)


@lru_cache(maxsize=8)
def mel_filters(n_mels: int = N_MELS, n_fft: int = N_FFT, sample_rate: int = SAMPLE_RATE) -> np.ndarray:
    """Area-normalised triangular Slaney filters, shape (n_mels, n_fft//2+1)."""
    bins = np.arange(n_fft // 2 + 1) * sample_rate / n_fft
    edges = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(sample_rate / 2), n_mels + 2))
    lower = (bins[None, :] - edges[:-2, None]) / (edges[1:-1] - edges[:-2])[:, None]
    upper = (edges[2:, None] - bins[None, :]) / (edges[2:] - edges[1:-1])[:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    weights *= (2.0 / (edges[2:] - edges[:-2]))[:, None]
    return weights


@lru_cache(maxsize=2)
def _hann(n: int) -> np.ndarray:
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def log_mel(x: np.ndarray, n_mels: int = N_MELS, seconds: int = SEGMENT_SECONDS) -> np.ndarray:
    """Log-mel spectrogram of a 16 kHz clip padded or cut to ``seconds``.

    Returns float32 of shape (n_mels, seconds * 100). Frames that lie wholly
    in the zero padding have zero power, so their spectra are not computed;
    they take the log floor directly, which gives the same values.
    """
    n = SAMPLE_RATE * seconds
    audio = np.zeros(n, dtype=np.float64)
    x = np.asarray(x, dtype=np.float64)[:n]
    audio[: x.size] = x
    padded = np.pad(audio, N_FFT // 2, mode="reflect")
    n_frames = (padded.size - N_FFT) // HOP
    nonzero = np.flatnonzero(padded)
    live = 0 if nonzero.size == 0 else min(n_frames, int(nonzero[-1]) // HOP + 1)
    logged = np.full((n_mels, n_frames), -10.0)
    if live:
        frames = np.lib.stride_tricks.as_strided(
            padded, shape=(live, N_FFT), strides=(padded.strides[0] * HOP, padded.strides[0]))
        spectrum = np.fft.rfft(frames * _hann(N_FFT), axis=1)
        power = spectrum.real ** 2 + spectrum.imag ** 2
        logged[:, :live] = np.log10(np.maximum(mel_filters(n_mels) @ power.T, 1e-10))
    logged = np.maximum(logged, logged.max() - 8.0)
    return ((logged + 4.0) / 4.0).astype(np.float32)
