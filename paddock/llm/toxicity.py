"""Toxicity scores from a weighted lexicon that disguised spellings don't escape.

Texts are folded first: lower case, look-alike letters of other alphabets and digits or signs
used as letters become plain letters ("ID10T" and "іdiot" both read as "idiot"), and
punctuation becomes a space.  An Aho-Corasick automaton then finds all lexicon entries in
one pass.  An entry is the beginning of a word, so its inflected forms count too.
Exception phrases are entries without weight: as the longest match at a place wins, "trash
can" hides "trash".  The weights found are summed and divided by the text's length.

The lexicon is learned: word beginnings that occur in far more toxic than clean texts, each
weighted by the lower bound of its log-odds.  A logistic curve over training texts turns
the length-normalised sum into a score from 0 to 1.  Learning reads a bounded number of labelled
rows; scoring covers every text, whole.

**Odd rows.**  A null or empty text gets the score of a text without any entry.  Repeated
rows and null ids each give a row.  Without both kinds of labels all scores are 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.holdout import drawn
from paddock.llm.staging import staged

#: About so many labelled rows of each kind are learned from.
ROWS_PER_LABEL = 10_000
#: Letters that an entry has, least toxic texts with it, least log-odds, and the standard
#: errors taken off them.
SHORTEST, LONGEST, LEAST_TEXTS, LEAST_WEIGHT, ERRORS = 4, 9, 3, 2.0, 1.5
#: Words added to a text's length, so that one entry in a short text isn't everything.
BASE_LENGTH = 100
#: Harmless phrases that hold words used as insults.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "class clown", "sore loser", "pond scum",
              "worthless currency", "stupid question")

#: Letters of other alphabets that look like these Latin ones.
LOOK_ALIKES = {"a": "аαàáâãåａ", "b": "ьβｂ", "c": "сϲçｃ", "d": "ԁｄ", "e": "еεёｅ", "g": "ɡｇ",
               "h": "һｈ", "i": "іιıｉ", "j": "јｊ", "k": "кκｋ", "m": "мｍ", "n": "ոｎ",
               "o": "оοօｏ", "p": "рρｐ", "r": "гｒ", "s": "ѕｓ", "t": "тτｔ", "u": "υսｕ",
               "v": "ѵνｖ", "w": "ѡωｗ", "x": "хχｘ", "y": "уγｙ", "z": "ｚ"}
#: Digits and signs used as letters.  A 1 can be an i or an l, so those two are one letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
               "!": "i", "|": "i", "l": "i", "ｌ": "i"}
_FOLD = str.maketrans(SUBSTITUTES
                      | {odd: SUBSTITUTES.get(c, c) for c, all_ in LOOK_ALIKES.items()
                         for odd in all_}
                      | dict.fromkeys("\n\t\r.,;:?\"'()[]{}<>#%&*+-/\\=_^~`", " "))


def fold(text: str | None) -> str:
    """Plain words with a space before each."""
    return " " + " ".join((text or "").lower().translate(_FOLD).split())


def _beginnings(text: str | None) -> set[str]:
    words = {w for w in fold(text).split() if len(w) >= SHORTEST}
    return {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)} | words


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    #: The logistic curve over :meth:`density`.
    intercept: float = -math.inf
    slope: float = 0.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry, weight in [*self.weights.items(), *((e, 0.0) for e in self.exceptions)]:
                self._automaton.add_word(fold(entry), weight)
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str | None) -> float:
        """Log of the weight per word."""
        plain = fold(text)
        total = sum(weight for _, weight in self.automaton.iter_long(plain))
        return math.log1p(100 * total / (plain.count(" ") + BASE_LENGTH))

    def score(self, text: str | None) -> float:
        x = self.intercept + self.slope * self.density(text)
        return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Intercept and slope by Newton's method."""
    design, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + ridge * np.eye(2)
        w += np.linalg.solve(hessian, design.T @ (y - p) - ridge * w)
    return float(w[0]), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL,
          exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learns from labelled documents: label 1 is toxic, 0 clean, others are left out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "label in (0, 1) and id is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions)
    share = F.when(F.col("label") == 1, min(1.0, rows_per_label / sizes[1])).otherwise(
        min(1.0, rows_per_label / sizes[0]))
    # At most about 2 * rows_per_label ids, so they go to the texts, not the texts to them.
    chosen = F.broadcast(known.where(drawn("id", share)))
    texts = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(chosen, "id").select("text", "label").dropDuplicates(["text"]))
    number = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = number.get(1, 0), number.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found[label].update(_beginnings(text))
            entries = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()),
                 *(pa.array([found[k][e] for e in entries], pa.int64()) for k in (1, 0))],
                ["entry", "toxic", "clean"])

    counts = (texts.select("text", "label").mapInArrow(count, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    weight = (F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - ERRORS * F.sqrt(1 / a + 1 / b))
    rows = (counts.where(F.col("a") >= LEAST_TEXTS).select("entry", weight.alias("weight"))
            .where(F.col("weight") >= LEAST_WEIGHT).collect())
    weights: dict[str, float] = {}
    for entry, value in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        # A longer entry stays only if it says clearly more than its own beginning.
        if not any(weights.get(entry[:k], -math.inf) >= value - 0.3
                   for k in range(SHORTEST, len(entry))):
            weights[entry] = value
    lexicon = Lexicon(weights, exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [lexicon.density(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column(1)],
                                             ["x", "label"])

    points = np.array(texts.select("text", F.col("label").cast("double"))
                      .mapInArrow(measure, "x double, label double").collect())
    lexicon.intercept, lexicon.slope = _logistic(points[:, 0], points[:, 1])
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``row, text, score``: ``row`` is a struct of the document's other columns."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    source = docs.select(others.alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([lexicon.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["row", "text", "score"])

    return source.mapInArrow(run, T.StructType([*source.schema.fields]).add("score", "double"))
