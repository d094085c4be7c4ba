"""Subword encoding and decoding with a merge-type SentencePiece vocabulary.

A text starts as single characters.  An *agenda* holds the adjacent pairs whose joined
text is in the vocabulary, best score first and leftmost among equals; the top pair
merges, its new neighbours enter the agenda, and outdated entries are skipped, until
none is left.  Characters outside the vocabulary become byte tokens.

In these vocabularies no piece goes on past the end of a word, so each distinct word of an
Arrow batch is encoded once, with the agendas of all words worked off side by side.  The
``sentencepiece`` library encodes and decodes each of these words as a check; if it disagrees
(a model that rewrites characters before encoding), its result holds for that whole batch.

**Odd rows.**  A null text is an empty one, which has no tokens.  Repeated rows and null
ids each give a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import Merges, Words, joined, slices, split_before_spaces

SPACE = "▁"  # stands for a space inside pieces
#: Longer words are merged one by one.
LONG = 500


class PieceTokens:
    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(sp.get_piece_size())
        self.ids, self.cost, self.byte_ids = {}, {}, [sp.unk_id()] * 256
        text = [b""] * len(every)  # what a token adds to a decoded text
        for i in every:
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], text[i] = i, bytes([value])
            elif sp.is_unknown(i):
                text[i] = " ⁇ ".encode()
            elif not sp.is_control(i):
                piece = piece.replace(SPACE, " ")
                self.ids[piece], self.cost[piece], text[i] = i, -sp.get_score(i), piece.encode()
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError(f"{model_file} has pieces that go on past the end of a word")
        self.text = pa.array(text, pa.large_binary())
        self.decimals = pa.array([str(i) for i in every], pa.large_string())
        self.merges = Merges(self.ids, self.cost)
        # Characters without a token of their own are negative until all merging is done.
        self.symbols = -1 - np.arange(0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i

    def merge(self, word: str) -> list[int]:
        """The ids of one word, its leading spaces included."""
        cost, n = self.cost, len(word)
        symbols: list[str | None] = list(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[pair], i, pair) for i in range(n - 1)
                  if (pair := word[i:i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if symbols[i] is None or j == n or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j], k = pair, None, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if (joined := pair + symbols[k]) in cost:
                    heappush(agenda, (cost[joined], i, joined))
            if (h := before[i]) >= 0 and (joined := symbols[h] + pair) in cost:
                heappush(agenda, (cost[joined], h, joined))
        ids = []
        for s in symbols:
            if s in self.ids:
                ids.append(self.ids[s])
            elif s is not None:
                ids += [self.byte_ids[b] for b in s.encode()]
        return ids

    def _with_bytes(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters without a token by their bytes' tokens."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, starts
        spelled = {c: [self.byte_ids[b] for b in chr(-1 - c).encode()]
                   for c in np.unique(ids[unknown]).tolist()}
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(spelled[c]) for c in ids[unknown].tolist()]
        at = np.concatenate([[0], np.cumsum(counts)])
        out = np.repeat(ids, counts)
        for c, tokens in spelled.items():
            first = at[np.flatnonzero(ids == c)]
            for k, token in enumerate(tokens):
                out[first + k] = token
        return out, at[starts]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and where each word's begin; shortest words first."""
        lengths = pc.utf8_length(words).to_numpy()
        short = int(np.searchsorted(pc.binary_length(words).to_numpy(), LONG, "right"))
        letters = np.frombuffer(joined(words, np.array([0, short]))[0].as_py()
                                .encode("utf-32-le"), "<u4")
        ids, starts = self._with_bytes(*self.merges(
            self.symbols[letters], np.concatenate([[0], np.cumsum(lengths[:short])])))
        rest = [self.merge(w) for w in words[short:].to_pylist()]
        ids = np.concatenate([ids, *(np.array(r, np.int64) for r in rest)])
        starts = np.concatenate([starts, starts[-1] + np.cumsum([len(r) for r in rest],
                                                                dtype=np.int64)])
        # The library puts the first space itself.
        every = self.library.encode([w[1:] for w in words.to_pylist()], num_threads=1)
        theirs = np.fromiter(chain.from_iterable(every), np.int64)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, every), np.int64, len(every)))])
        if not (np.array_equal(ids, theirs) and np.array_equal(starts, ends)):
            # A lone space has a token here, but the library is given an empty text.
            several = np.repeat(lengths > 1, np.diff(starts))
            if not (np.array_equal(ids[several], theirs) and
                    np.array_equal(np.diff(starts)[lengths > 1], np.diff(ends)[lengths > 1])):
                ids, starts = theirs, ends
        return ids, starts

    def words(self, texts: pa.Array) -> Words:
        """Each word with the spaces before it; a text's first word has one more."""
        return Words.of(split_before_spaces(pc.replace_substring(texts, SPACE, " ")))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, end to end, and where each text's begin."""
        words = self.words(texts)
        return words.place(*self.encode_words(words.distinct))

    def decode_words(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The text of each word of :meth:`encode_words`, with the space before it."""
        own = joined(self.text.take(pa.array(ids)), starts)
        flat, bounds = ids.tolist(), starts.tolist()
        every = self.library.decode([flat[a:b] for a, b in pairwise(bounds)], num_threads=1)
        texts = pc.binary_join_element_wise(
            pa.scalar(" ", pa.large_string()), pa.array(every, pa.large_string()),
            pa.scalar("", pa.large_string())).cast(own.type)
        return own if own.equals(texts) else pc.if_else(pa.array(np.diff(starts) > 0), texts, own)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of these ids, without the space that encoding put before it."""
        data = b"".join(self.text[i].as_py() for i in ids)
        return data.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_tokens(model_file: str) -> PieceTokens:
    """One encoder per Python worker, which later tasks find warm."""
    return PieceTokens(model_file)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id, ids``: each document's token ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids, offsets = piece_tokens(model_file).encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                 pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists],
                                                 ["id", "ids"])
                at += len(texts)

    return _mapped(docs, run, id_col, text_col, "ids array<int>")


def digests(docs: DataFrame, model_file: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: fingerprints of a round trip.

    The ids are hashed as decimals joined by commas, the decoded text as UTF-8.
    """
    def sha256(texts: pa.Array, skip: int = 0) -> pa.Array:
        return pa.array([hashlib.sha256(memoryview(t.as_buffer())[skip:]).hexdigest()
                         for t in texts], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model_file)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                words = tokens.words(texts)
                ids, starts = tokens.encode_words(words.distinct)
                _, offsets = words.place(ids, starts)
                listed = words.join(joined(tokens.decimals.take(pa.array(ids)), starts, ","), ",")
                decoded = words.join(tokens.decode_words(ids, starts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)),
                     # The space that encoding put before a text isn't part of it.
                     pa.array(np.diff(offsets)), sha256(listed), sha256(decoded, skip=1)],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(texts)

    return _mapped(docs, run, id_col, text_col,
                   "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _mapped(docs: DataFrame, run, id_col: str, text_col: str, columns: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, {columns}"))
