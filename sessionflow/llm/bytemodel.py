"""A byte-level language model that mixes predictions of single bits from several contexts.

Each byte is eight binary decisions. For every decision the last 0 to ORDER bytes each look
up how often either bit followed them, in a table of hashed contexts. The log odds are mixed
with weights from a set that a gate picks by how well the contexts are known, and the result
is corrected by what happened when the mix said the same before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

ORDER = 5
# Hashed contexts of all orders share so many slots, however much text is counted.
SLOTS = 1 << 23
# Texts are parted by a byte that UTF-8 never has; the first one after a text is its end.
END = b"\xff"
# Bytes handled at once.
PIECE = 1 << 20
GATES = 4 * (ORDER + 1)
CELLS = 64
BITS = np.arange(8)
ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)]


def windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts and their ends, with the ORDER bytes before it, and the number of its text."""
    data = END * 8 + (END * ORDER).join([*texts, b""])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.append(0, np.cumsum(sizes + ORDER))
    for first in range(0, int(starts[-1]), PIECE):
        last = min(first + PIECE, int(starts[-1]))
        found = np.ndarray(last - first, ">u8", data, first + 1, (1,)).astype(np.uint64) & np.uint64((1 << 8 * (ORDER + 1)) - 1)
        own = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, last))
        owner = np.repeat(np.arange(own.start, own.stop), np.diff(np.clip(starts[own.start : own.stop + 1], first, last)))
        # What follows a text's end belongs to no text.
        real = np.arange(first, last) - starts[owner] <= sizes[owner]
        yield found[real], owner[real]


def decisions(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all contexts (orders, decisions) and bits of the eight decisions behind each window's last byte."""
    last = (found & np.uint64(255)).astype(np.int64)[:, None]
    # A context and half a byte share neighbouring slots, told apart by the half's bits known so far, with a leading one.
    halves = np.hstack([last >> 4, last & 15])
    known = (halves[..., None] | 16) >> (4 - BITS[:4])
    half = np.hstack([0 * last, last >> 4 | 16]).astype(np.uint64)
    slots = np.empty((ORDER + 1, len(found), 2, 4), np.int64)
    for order in range(ORDER + 1):
        context = (found >> np.uint64(8)) & np.uint64((1 << 8 * order) - 1) | np.uint64(order << 8 * ORDER)
        mixed = (context[:, None] << np.uint64(8) | half) * ODD[0]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD[1] >> np.uint64(65 - SLOTS.bit_length())
        np.bitwise_xor(mixed.astype(np.int64)[..., None], known, out=slots[order])
    return slots.reshape(ORDER + 1, -1), ((last >> (7 - BITS)) & 1).ravel()


def count(found: np.ndarray, times: np.ndarray, table: np.ndarray) -> None:
    """Adds windows to ``table`` (slots, 2), how often either bit followed a context."""
    slots, bits = decisions(found)
    np.add.at(table.reshape(-1), (slots * 2 + bits).ravel(), np.tile(np.repeat(times, 8), ORDER + 1).astype(table.dtype))


def log_odds(seen: np.ndarray) -> np.ndarray:
    return np.log((seen[..., 1] + np.float32(0.1)) / (seen[..., 0] + np.float32(0.1)))


def familiarity(seen: np.ndarray) -> np.ndarray:
    """0 to 4 by how often a context was seen: never, once or twice, up to 15, up to 255, more."""
    return np.searchsorted([1, 3, 16, 256], seen.sum(-1), "right").astype(np.uint8)


def gates(known: np.ndarray) -> np.ndarray:
    """The set of weights, by the longest context seen and how often it was, from familiarities (orders, decisions)."""
    longest = np.maximum(np.logical_and.accumulate(known > 0).sum(0) - 1, 0)
    return 4 * longest + np.maximum(np.take_along_axis(known, longest[None], 0)[0].astype(np.int64) - 1, 0)


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def cell(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds * 3 + CELLS / 2).astype(np.int64), 0, CELLS - 1)


@dataclass
class Mixer:
    """Weights per gate, and for each gate and cell of the mix how often the bit was 1, and how often seen.

    ``mass`` is how many decisions each gate has learned from, ``squares`` how strongly.
    """

    weights: np.ndarray
    mass: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        shape = (GATES, ORDER + 1)
        return cls(np.full(shape, 0.3), np.zeros((GATES, 1)), np.zeros((GATES, CELLS)), np.zeros((GATES, CELLS)), np.full(shape, 1e-3))

    def sums(self) -> np.ndarray:
        """What to add up over several mixers for ``merged``."""
        return np.concatenate([part.ravel() for part in (self.weights * self.mass, self.mass, self.ones, self.total)])

    @classmethod
    def merged(cls, sums: np.ndarray) -> Mixer:
        """Weights average, counts add up."""
        mixer = cls.new()
        ends = np.cumsum([mixer.weights.size, mixer.mass.size, mixer.ones.size])
        weights, mixer.mass, mixer.ones, mixer.total = (part.reshape(GATES, -1) for part in np.split(sums, ends))
        mixer.weights = np.where(mixer.mass > 0, weights / np.maximum(mixer.mass, 1), mixer.weights)
        return mixer

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[gate, order] * odds[order] for order in range(ORDER + 1)), -20, 20)

    def chance(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Probability of a 1."""
        mixed = self.mix(odds, gate)
        first, at = sigmoid(mixed), (gate, cell(mixed))
        return (first + (self.ones[at] + 20 * first) / (self.total[at] + 20)) / 2

    def learn(self, table: np.ndarray, found: np.ndarray, times: np.ndarray, step: int = 256, rate: float = 0.05) -> None:
        """Adapts to windows in turn, each judged by the counts without itself."""
        for start in range(0, len(found), step):
            slots, bits = decisions(found[start : start + step])
            seen = table[slots].astype(np.float32)
            seen[:, np.arange(len(bits)), bits] -= 1
            odds, gate = log_odds(seen), gates(familiarity(seen))
            weight = np.repeat(times[start : start + step], 8).astype(float)
            mixed = self.mix(odds, gate)
            mass = np.bincount(gate, weight, GATES)[:, None]
            miss = (bits - sigmoid(mixed)) * weight
            slope = np.stack([np.bincount(gate, miss * odd, GATES) for odd in odds], 1) / np.maximum(mass, 1)
            self.squares += slope**2
            self.weights += rate * slope / np.sqrt(self.squares)
            self.mass += mass
            at = gate * CELLS + cell(mixed)
            self.ones += np.bincount(at, bits * weight, GATES * CELLS).reshape(GATES, CELLS)
            self.total += np.bincount(at, weight, GATES * CELLS).reshape(GATES, CELLS)


class Scorer:
    """Log10 probabilities of texts. Remembers the bytes it has seen after their contexts."""

    REMEMBERED = 1 << 21

    def __init__(self, odds: np.ndarray, known: np.ndarray, mixer: Mixer):
        """Takes over ``odds``: their last three bits give way to ``known``, so that a slot is looked up once."""
        self.odds, self.mixer = odds, mixer
        bits = odds.view(np.uint32)
        bits &= np.uint32(~7 & 0xFFFFFFFF)
        bits |= known
        self.keys, self.logs = np.full(self.REMEMBERED, ~np.uint64(0)), np.zeros(self.REMEMBERED, np.float32)

    def last_bytes(self, found: np.ndarray) -> np.ndarray:
        """Log10 probability of each window's last byte after the others."""
        slots, bits = decisions(found)
        odds = self.odds[slots]
        one = self.mixer.chance(odds, gates((odds.view(np.uint32) & np.uint32(7)).astype(np.uint8)))
        return np.log10(np.where(bits == 1, one, 1 - one)).reshape(-1, 8).sum(1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        total = np.zeros(len(texts))
        for found, owner in windows(texts):
            place = (found * ODD[0] >> np.uint64(65 - self.REMEMBERED.bit_length())).astype(np.int64)
            logs, missed = self.logs[place].astype(float), np.flatnonzero(self.keys[place] != found)
            if len(missed):
                back, fresh = pd.factorize(found[missed])
                values = np.concatenate([self.last_bytes(fresh[at : at + 5000]) for at in range(0, len(fresh), 5000)]).astype(np.float32)
                logs[missed] = values[back]
                own = place[missed]
                # Of windows that share a place the last one stays, with its own value.
                self.keys[own] = found[missed]
                self.logs[own] = logs[missed]
            total += np.bincount(owner, logs, len(texts))
        return total
