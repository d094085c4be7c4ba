"""Which documents a model may learn from, decided by the document's id alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str | Column) -> Column:
    """True for a third of all ids; a null id counts as the text "null"."""
    key = F.coalesce(F.col(id_col) if isinstance(id_col, str) else id_col, F.lit(None))
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("null"))), F.lit(3)) == 1


def drawn(id_col: str, share: Column | float) -> Column:
    """True for about this share of ids, the same ones on every run."""
    return F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(1_000_000) * share
