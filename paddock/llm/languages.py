"""The languages of a text and their shares, by a mixture model over its passages.

A text is cut into short passages.  Under each language a passage has a likelihood from
that language's three-byte sequences.  Expectation-maximisation then estimates what
share of the text each of a set of languages has.  The set starts with the single best
language; another joins only while it raises the text's log-likelihood by more than a
penalty that grows with the text, so noise doesn't count as a language.

The sequences' frequencies come from a bounded number of documents per language.
Every document is scored, whole, and in batches: the estimates of all texts of a batch
advance together.

**Odd rows.**  A null text, or one without a letter, has the language ``und`` and score 0.
Repeated rows and null ids each give a row.  Languages without any training text are
unknown; with no training rows at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.holdout import drawn
from paddock.llm.words import slices

UNKNOWN = "und"
#: About so many documents of each language are learned from.
DOCS_PER_LANGUAGE = 3000
#: Hash buckets of byte sequences, bytes of a passage, rounds of estimation.
BUCKETS, PASSAGE, ROUNDS = 1 << 15, 48, 12
#: Log-likelihood that one more language must gain, per doubling of the passages.
PENALTY = 12.0
#: Likelihoods held in memory at once.
AT_ONCE = 16_000_000

#: ASCII other than letters reads as a space; bytes of other characters stay.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes from each position on, and where each text begins."""
    texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    b = _LETTERS[np.concatenate([data, [32, 32]]).astype(np.uint8)]
    three = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return (three * np.uint32(2654435761)) >> np.uint32(17), offsets - offsets[0]


@dataclass
class LanguageModel:
    """``log_rates[s, l]``: log-probability of sequence bucket s in language l."""
    languages: list[str]
    log_rates: np.ndarray

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods (passage, language) and each text's number of passages."""
        buckets, offsets = _sequences(texts)
        scores = self.log_rates[buckets]
        lengths = np.diff(offsets)
        for back in (1, 2):  # these sequences reach into the next text
            scores[offsets[1:][lengths >= back] - back] = 0
        counts = -(-lengths // PASSAGE)
        first = np.cumsum(counts) - counts
        starts = (np.repeat(offsets[:-1] - first * PASSAGE, counts)
                  + np.arange(counts.sum()) * PASSAGE)
        if not len(starts):
            return np.empty((0, len(self.languages))), counts
        return np.add.reduceat(scores, starts, axis=0).astype(np.float64), counts

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each text's estimated share of every language; all zero without any bytes."""
        likelihood, counts = self.passages(texts)
        result = np.zeros((len(texts), len(self.languages)))
        rows = np.flatnonzero(counts)
        if not len(rows) or not self.languages:
            return result
        counts = counts[rows]
        starts = np.cumsum(counts) - counts
        total = np.add.reduceat(likelihood, starts, axis=0)
        chosen = total == total.max(1, keepdims=True)
        chosen &= np.cumsum(chosen, 1) == 1
        best, share = total.max(1), chosen.astype(float)
        todo = np.arange(len(rows))
        for _ in range(len(self.languages) - 1):
            # What the passages would gain if each could take another language freely.
            at = np.concatenate([np.arange(s, s + n) for s, n in zip(
                starts[todo], counts[todo], strict=True)]) if len(todo) < len(rows) else slice(None)
            own, n = likelihood[at], counts[todo]
            begin = np.cumsum(n) - n
            now = np.where(np.repeat(chosen[todo], n, axis=0), own, -np.inf).max(1, keepdims=True)
            gain = np.add.reduceat(np.maximum(own - now, 0), begin, axis=0)
            least = PENALTY * np.log2(n + 1)
            hopeful = gain.max(1) > least
            if not hopeful.any():
                break
            keep = np.repeat(hopeful, n)
            todo, own, n, least = todo[hopeful], own[keep], n[hopeful], least[hopeful]
            more = chosen[todo].copy()
            more[np.arange(len(todo)), gain[hopeful].argmax(1)] = True
            estimate, value = _estimate(own, n, more)
            better = value - best[todo] > least
            todo = todo[better]
            chosen[todo], share[todo], best[todo] = more[better], estimate[better], value[better]
            if not len(todo):
                break
        result[rows] = share
        return result


def _estimate(likelihood: np.ndarray, counts: np.ndarray,
              allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every text's shares over its allowed languages."""
    starts = np.cumsum(counts) - counts
    peak = likelihood.max(1, keepdims=True)
    relative = np.exp(likelihood - peak) + 1e-300
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = relative * np.repeat(share, counts, axis=0)
        share = np.add.reduceat(joint / joint.sum(1, keepdims=True), starts, axis=0)
        share /= counts[:, None]
    mixed = (relative * np.repeat(share, counts, axis=0)).sum(1)
    return share, np.add.reduceat(np.log(mixed) + peak[:, 0], starts)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learns from about ``docs_per_language`` of the given documents of each language."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, docs_per_language / n))])
    # A bounded number of texts, so a few tasks can count them.
    sample = (rows.where(drawn("id", share[F.col("lang")])).dropDuplicates(["text"])
              .repartition(4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                texts = batch.column(0).filter(pc.equal(batch.column(1), lang))
                for some in slices(texts):
                    found = np.bincount(_sequences(some)[0], minlength=BUCKETS)
                    counts[lang] = counts.get(lang, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()),
             pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())],
            ["lang", "counts"])

    languages = sorted(sizes)
    counts = np.zeros((BUCKETS, len(languages)))
    for r in sample.select("text", "lang").mapInArrow(run, "lang string, counts binary").collect():
        counts[:, languages.index(r["lang"])] += np.frombuffer(r["counts"], "<i8")
    # Sequences that a language lacks get a small part of the rate they have overall.
    overall = (counts.sum(1, keepdims=True) + 0.5) / (counts.sum() + 0.5 * BUCKETS)
    smooth = counts + 200 * overall
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``row, text, language, share, shares``: each document's main language and all shares.

    ``row`` is a struct of the document's other columns.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    source = docs.select(others.alias("row"), F.col(text_col).alias("text"))
    at_once = AT_ONCE // max(1, len(model.languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            shares = [np.zeros((0, len(model.languages)))]
            for some in slices(batch.column(1), at_once):
                written = pc.match_substring_regex(some, r"\p{L}").to_numpy(zero_copy_only=False)
                shares.append(model.shares(some) * written[:, None])
            every = np.pad(np.concatenate(shares), ((0, 0), (0, 1)))
            # The last column, for no language, wins only where all shares are zero.
            every[every.sum(1) == 0, -1] = 1
            main = every.argmax(1)
            value = np.where(main == len(model.languages), 0, every[np.arange(len(main)), main])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[main], pa.string()), pa.array(value),
                 pa.array(list(every[:, :-1]), pa.list_(pa.float64()))],
                ["row", "text", "language", "share", "shares"])

    return source.mapInArrow(
        run, T.StructType([*source.schema.fields]).add("language", "string")
        .add("share", "double").add("shares", T.ArrayType(T.DoubleType())))
