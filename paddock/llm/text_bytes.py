"""Words of texts as bytes: A-Z lower-cased, cut at everything in ASCII but letters and digits.

UTF-8 texts needn't be decoded for this, as their other characters hold no ASCII byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: The same words for Spark's functions.
JAVA_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of one text cut into words at once; bounds a worker's memory.
AT_ONCE = 4_000_000


def lowered(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def lowered_texts(texts: pa.Array) -> Iterator[bytes]:
    """Each text in lower case, a null as an empty one."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").lower()


def words(text: bytes) -> Iterator[list[bytes]]:
    """A lowered text's words, in runs of bounded size."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + AT_ONCE)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, at, end)
        at = end


def numbered(text: bytes, numbers: Mapping[bytes, int]) -> np.ndarray:
    """The number of each word of a lowered text, 0 for those without one."""
    def runs() -> Iterable[np.ndarray]:
        for run in words(text):
            yield np.fromiter((numbers.get(w, 0) for w in run), np.int64, len(run))
    return np.concatenate([np.empty(0, np.int64), *runs()])
