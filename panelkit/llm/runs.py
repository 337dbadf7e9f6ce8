"""Hashes of runs of consecutive units (bytes or words), and content-defined anchors of long runs."""

from __future__ import annotations

import numpy as np

from panelkit.llm.words import BASE_POWERS, mix


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each position on; documents are told apart by the caller."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = BASE_POWERS(1 << len(codes).bit_length())  # few sizes, as each is kept
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverses[:n])


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each position on."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor, document, first, last): neighbouring windows that share their least ``gram``-hash.

    Equal windows have equal anchors wherever they stand, so only windows with a repeated anchor can repeat.
    ``first`` and ``last`` are positions in ``codes``.
    """
    least = least_within(run_hashes(codes, gram), window - gram + 1)
    owner = np.searchsorted(bounds, np.arange(len(least)), "right") - 1
    whole = np.flatnonzero(np.arange(len(least)) + window <= bounds[owner + 1])
    least, owner = least[whole], owner[whole]
    if not len(whole):
        return least, owner, whole, whole
    start = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])
    return least[start], owner[start], whole[start], whole[np.r_[start[1:], len(whole)] - 1]


def repeats_itself(codes: np.ndarray, runs: tuple[np.ndarray, ...], window: int, gram: int) -> np.ndarray:
    """Whether the anchor stands more than once within each run's windows."""
    anchor, _, first, last = runs
    if not len(anchor):
        return np.zeros(0, bool)
    grams, step = run_hashes(codes, gram), np.arange(window - gram + 1)
    early = (grams[first[:, None] + step] == anchor[:, None]).argmax(axis=1) + first
    late = last + window - gram - (grams[last[:, None] + step[::-1]] == anchor[:, None]).argmax(axis=1)
    return early != late
