"""Work on each distinct word of a batch of texts, then put the results back in place."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text cut into words at once; bounds a worker's memory.
AT_ONCE = 16_000_000


def slices(texts: pa.Array, at_once: int = AT_ONCE) -> Iterator[pa.Array]:
    """The texts, nulls as empty ones, in runs of about so many bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        size = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, size + at_once, "right")))
        yield texts.slice(at, end - at)
        at = end


def joined(parts: pa.Array, offsets: np.ndarray, separator: str = "") -> pa.Array:
    """The parts between one offset and the next, joined."""
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), parts)
    if pa.types.is_large_binary(parts.type):
        separator = separator.encode()
    return pc.binary_join(lists, pa.scalar(separator, parts.type))


def split_before_spaces(texts: pa.Array) -> pa.LargeListArray:
    """Each text's words with the spaces before them, after one more space in front.

    An empty text has no words.
    """
    blank = pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, ""), blank,
                       pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, blank))
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        return pa.array([re.findall(" +[^ ]*", t) for t in texts.to_pylist()],
                        pa.large_list(pa.large_string()))
    if pc.any(pc.match_substring(texts, "  ")).as_py():
        marked = pc.replace_substring_regex(texts, "( +)", "\0\\1")
    else:
        marked = pc.replace_substring(texts, " ", "\0 ")
    return pc.split_pattern(marked, "\0").cast(pa.large_list(pa.large_string()))


@dataclass
class Words:
    """``distinct`` words, shortest first, the number of each word of all texts, and each
    text's first word."""
    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.LargeListArray) -> Words:
        """From each text's words; empty ones are dropped."""
        flat = lists.flatten()
        offsets = np.asarray(lists.offsets)
        offsets = offsets - offsets[0]
        full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        if not full.all():
            offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
            flat = flat.filter(pa.array(full))
        coded = flat.dictionary_encode()
        order = np.argsort(pc.binary_length(coded.dictionary).to_numpy(), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return cls(coded.dictionary.take(pa.array(order)), rank[np.asarray(coded.indices)],
                   offsets)

    def place(self, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's values, end to end, and their offsets.

        Word i has ``values[starts[i]:starts[i + 1]]``.
        """
        counts = np.diff(starts)[self.numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(starts[self.numbers] - ends[:-1], counts)
        at += np.arange(len(at))
        return values[at], ends[self.offsets]

    def join(self, parts: pa.Array, separator: str = "") -> pa.Array:
        """Each text's parts, one per word, joined."""
        return joined(parts.take(pa.array(self.numbers)), self.offsets, separator)


class Merges:
    """Repeatedly merges the best adjacent pair of every word, all words at once.

    A word's *agenda* is its stretch of one array that holds, for each symbol, the cost of
    merging it with the next one, and its position; the least entry is the pair to merge.
    """

    NONE = np.iinfo(np.int64).max
    #: Symbols that are merged together; few enough for a processor's cache.
    TOGETHER = 30_000

    def __init__(self, tokens: dict, cost: dict):
        """``tokens`` maps texts to numbers; a pair merges to their joined text, lower
        ``cost`` first and leftmost among equals."""
        order = {c: k for k, c in enumerate(sorted(set(cost.values())))}
        pairs = sorted((tokens[t[:k]] << 32 | tokens[t[k:]], order[c], tokens[t])
                       for t, c in cost.items() for k in range(1, len(t))
                       if t[:k] in tokens and t[k:] in tokens)
        self.pairs, self.order, self.into = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

    def __call__(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols and where each word starts; negative symbols never merge.

        Words should come in order of their length, as each run of words takes as many
        steps as its longest.
        """
        merged, counts, at = [], [], 0
        while at < len(starts) - 1:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + self.TOGETHER, "right")) - 1)
            some, first = self._merge(symbols[starts[at]:starts[end]].astype(np.int64),
                                      starts[at:end + 1] - starts[at])
            merged.append(some)
            counts.append(np.diff(first))
            at = end
        return (np.concatenate([np.empty(0, np.int64), *merged]),
                np.concatenate([[0], np.cumsum(np.concatenate([[], *counts]))]).astype(np.int64))

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[starts[1:] - 1] = n
        before[starts[:-1]] = -1
        agenda, into = np.full(n, self.NONE), np.zeros(n, np.int64)

        def enter(left: np.ndarray, right: np.ndarray) -> None:
            a, b = symbols[left], symbols[right]
            pair = np.where((a < 0) | (b < 0), -1, a << 32 | b)
            k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[k] == pair
            agenda[left] = np.where(known, self.order[k] << 32 | left, self.NONE)
            into[left] = self.into[k]

        left = np.flatnonzero(after < n)
        enter(left, left + 1)
        alive = np.ones(n, bool)
        while n:
            best = np.minimum.reduceat(agenda, starts[:-1])
            left = best[best < self.NONE] & 0xFFFFFFFF
            if not len(left):
                break
            gone = after[left]
            right = after[gone]
            symbols[left] = into[left]
            alive[gone] = False
            agenda[gone] = agenda[left] = self.NONE
            after[left] = right
            inner = right < n
            before[right[inner]] = left[inner]
            enter(left[inner], right[inner])
            first = before[left]
            inner = first >= 0
            enter(first[inner], left[inner])
        return symbols[alive], np.concatenate([[0], np.cumsum(alive)])[starts]

