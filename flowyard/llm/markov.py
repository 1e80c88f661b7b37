"""Hidden Markov model arithmetic over sequences of symbol numbers, many sequences side by side."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class HiddenMarkov:
    """``start`` per state, ``move[i, j]`` from state i to j, and ``emit[symbol, state]``."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def side_by_side(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences by falling length, and how many of them reach each position."""
    order = np.argsort(-sizes, kind="stable")
    reach = len(sizes) - np.cumsum(np.bincount(sizes, minlength=1))[:-1]
    return order, reach


def log_likelihood(model: HiddenMarkov, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence ``symbols[ends[i]:ends[i + 1]]``, by scaled forward recursion."""
    order, reach = side_by_side(np.diff(ends))
    first, total = ends[:-1][order], np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(reach.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: HiddenMarkov, symbols: np.ndarray, ends: np.ndarray) -> HiddenMarkov:
    """Baum-Welch counts: expected starts, moves and emissions over all sequences, none of which may be empty."""
    order, reach = side_by_side(np.diff(ends))
    first, states, scales, at = ends[:-1][order], [], [], []
    state = np.tile(model.start, (len(order), 1))
    for t, n in enumerate(reach.tolist()):
        at.append(symbols[first[:n] + t])
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[at[-1]]
        scales.append(state.sum(axis=1, keepdims=True))
        state = state / scales[-1]
        states.append(state)
    moves, later, seen = np.zeros_like(model.move), None, [None] * len(states)
    for t in range(len(states) - 1, -1, -1):
        ahead = np.ones_like(states[t])
        if later is not None:
            moves += states[t][: len(later)].T @ later
            ahead[: len(later)] = later @ model.move.T
        seen[t] = states[t] * ahead
        later = model.emit[at[t]] * ahead / scales[t]
    weight, where = np.concatenate(seen or [np.zeros((0, len(model.start)))]), np.concatenate(at or [np.zeros(0, int)])
    emissions = np.stack([np.bincount(where, weight[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return HiddenMarkov(seen[0].sum(axis=0) if seen else np.zeros(len(model.start)), moves * model.move, emissions)


def updated(counts: HiddenMarkov, overall: np.ndarray, trust: float = 50.0) -> HiddenMarkov:
    """The model that fits the counts, smoothed towards the ``overall`` distribution of symbols."""
    emit = (counts.emit + trust * overall[:, None]) / (counts.emit.sum(axis=0) + trust * overall.sum())
    move = counts.move + 1
    start = counts.start + 1
    return HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit)
