"""A compact n-gram trie whose levels are memory-mapped Elias-Fano sequences.

Elias-Fano coding stores a rising sequence in little over the bits that each
step needs: the low bits of each value as they are, the high bits as a bit
vector in unary.  A value is found by selecting its high part's zeros in the
vector and comparing the few low parts between them.

- Level 2 is the sequence of ``context * classes + word`` of all pairs.
- Level 3 stores a word by its rank among the successors of the *middle* word,
  not by its number.  Ranks are small, as few words follow any one word.  The
  first value of each pair's children is a monotone pointer, itself coded the
  same way.

Probabilities and back-off weights are quantised to steps of 1/4096 in log10.
All look-ups take arrays, so that numpy does the work for a whole batch of texts.
"""

from __future__ import annotations

import mmap

import numpy as np

U64 = np.uint64


def _bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits, lowest first, into 64-bit words with a spare one at the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Positions of the k-th set bits (from 0); ``before`` counts those before each word."""
    at = np.searchsorted(before, k, side="right") - 1
    word, rest, inside = words[at], k - before[at], np.zeros(len(k), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = word & U64((1 << width) - 1)
        count = np.bitwise_count(low)
        up = rest >= count
        rest = rest - np.where(up, count, 0)
        word = np.where(up, word >> U64(width), low)
        inside += np.where(up, width, 0)
    return at * 64 + inside


class EliasFano:
    """A strictly rising sequence of integers below ``universe``."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.size, self.low_bits = (int(x) for x in parts["shape"])
        self.low, self.high, self.ones = parts["low"], parts["high"], parts["ones"]
        self.gaps = ~np.asarray(self.high)
        self.zeros = np.arange(len(self.ones), dtype=np.int64) * 64 - self.ones

    @classmethod
    def build(cls, values: np.ndarray, universe: int) -> EliasFano:
        values, n = np.asarray(values, np.int64), len(values)
        low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        low = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        low = low[:, :low_bits].ravel()
        high = np.zeros(n + (universe >> low_bits) + 2, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        words = _bits_to_words(high)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
        return cls({"shape": np.array([n, low_bits]), "low": _bits_to_words(low), "high": words, "ones": ones})

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(U64)
        value = self.low[word] >> shift
        value |= np.where(shift > 0, self.low[word + 1] << (U64(63) - shift) << U64(1), U64(0))
        return (value & U64((1 << self.low_bits) - 1)).astype(np.int64)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part under ``high``."""
        zero = np.maximum(high - 1, 0)
        return np.where(high > 0, _select(self.gaps, self.zeros, zero) - zero, 0)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        return ((_select(self.high, self.ones, i) - i) << self.low_bits) | self._low(i)

    def rank(self, values: np.ndarray) -> np.ndarray:
        """How many values are smaller than each of ``values``."""
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        first, last = self._below(high), self._below(high + 1)
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) >> 1
            less = self._low(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
        return first

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1."""
        if not self.size or not len(values):
            return np.full(len(values), -1)
        at = self.rank(values)
        inside = np.minimum(at, self.size - 1)
        return np.where((at < self.size) & (self.get(inside) == values), at, -1)


#: Steps of quantised logarithms in a power of ten; the least that can be stored is 10 ** -16.
STEPS = 4096


def quantise(chances: np.ndarray) -> np.ndarray:
    """The log10 of probabilities in steps of 1 / ``STEPS``, negated, in 16 bits."""
    return np.minimum(np.rint(np.log10(chances) * -STEPS), 65535).astype(np.uint16)


class NgramTrie:
    """Log10 probabilities of words after up to two others.

    Words are numbers below ``words``; the start mark is the last of them.
    """

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.words = len(parts["single"])
        self.level = {name: EliasFano({k.split(".")[1]: v for k, v in parts.items() if k.startswith(f"{name}.")})
                      for name in ("pairs", "first", "triples")}

    @classmethod
    def build(cls, single: np.ndarray, follow: np.ndarray, pairs: tuple[np.ndarray, np.ndarray],
              triples: tuple[np.ndarray, np.ndarray], strength: float) -> NgramTrie:
        """Smooth counts towards shorter contexts and lay out the levels.

        ``single`` has the probability of each word by itself and ``follow``
        how many words follow it in all.  ``pairs`` are sorted keys (``context
        * words + word``) with their counts; ``triples`` likewise, their
        context being the place of a pair in ``pairs``.  A shorter context
        weighs as much as ``strength`` occurrences of the longer one.  So the
        chances after any context add up to one, and a context needs its own
        count only, not a list of all that follows it.
        """
        n = len(single)
        (pair, pair_count), (triple, triple_count) = pairs, triples
        context, word = pair // n, pair % n
        pair_chance = (pair_count + strength * single[word]) / (follow[context] + strength)

        # The ranks of words among the successors of the word before them.
        starts = np.searchsorted(pair, np.arange(n + 1) * n)
        above, last = triple // n, triple % n
        middle = word[above]
        inner = np.searchsorted(pair, middle * n + last)
        triple_chance = (triple_count + strength * pair_chance[inner]) / (pair_count[above] + strength)
        width = np.diff(starts)[word]
        first = np.concatenate([[0], np.cumsum(width + 1)])  # strictly rising, also without successors
        parts = {"single": np.log10(single), "rest_one": np.log10(strength / (follow + strength)), "starts": starts,
                 "pair": quantise(pair_chance), "rest_two": quantise(strength / (pair_count + strength)),
                 "triple": quantise(triple_chance)}
        for name, values, universe in (("pairs", pair, n * n), ("first", first, int(first[-1]) + 1),
                                       ("triples", first[above] + inner - starts[middle], int(first[-1]) + 1)):
            parts |= {f"{name}.{k}": v for k, v in EliasFano.build(values, universe).parts.items()}
        return cls(parts)

    def log_chances(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log10 chance of each word after those before it; ``begins`` marks first words."""
        p, n = self.parts, self.words
        before = np.concatenate([[n - 1], words[:-1]])
        before[begins] = n - 1
        pair = self.level["pairs"].find(before * n + words)
        has = pair >= 0
        chance = np.where(has, 0.0, p["rest_one"][before] + p["single"][words])
        chance[has] = p["pair"][pair[has]] / -STEPS
        # The pair before a word ends where the word's own pair begins.
        above = np.concatenate([[-1], pair[:-1]])
        above[begins] = -1
        deep = np.flatnonzero(above >= 0)
        out = chance.copy()
        out[deep] -= p["rest_two"][above[deep]] / STEPS
        deep = deep[has[deep]]
        rank = pair[deep] - p["starts"][before[deep]]
        found = self.level["triples"].find(self.level["first"].get(above[deep]) + rank)
        hit = found >= 0
        out[deep[hit]] = p["triple"][found[hit]] / -STEPS
        return out


def memory_mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Copies of arrays in one memory map of their own, which goes back to the system as a whole."""
    places, size = {}, 0
    for name, array in arrays.items():
        places[name] = size
        size += -(-array.nbytes // 8) * 8
    space, out = mmap.mmap(-1, max(size, 1)), {}
    for name, array in arrays.items():
        out[name] = np.frombuffer(space, array.dtype, len(array), places[name])
        out[name][:] = array
    return out
