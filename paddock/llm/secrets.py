"""Finds credentials in texts, with a trigram index that spares most regex work.

Each rule is a regular expression.  From its pattern follows a Boolean query over
trigrams: every text that matches must hold all trigrams of at least one of the
pattern's literal alternatives (``api_?key`` gives "api_key" or "apikey").

1. *Index.*  One pass over the texts writes postings (trigram, document) for the
   trigrams that any rule asks for.
2. *Intersect.*  A document is a candidate of a rule if the postings of all
   trigrams of one alternative hold it.
3. *Verify.*  The rule's expression runs on its candidates only.

Rules without mandatory trigrams, such as long hexadecimal runs, scan every text.
All steps are DataFrame expressions.

**Spans.**  A match counts if it is the leftmost that doesn't overlap an earlier match
of the same rule, and if its decisive part is long enough; short ones are dropped after
matching.  Positions are code points, the end exclusive.

**Odd rows.**  A null text is an empty one and has no spans.  Rows that share an id are
candidates together, which changes no result, and each keeps its own row.  Rows with a
null id can't be looked up in the index, so they are candidates of every rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` in Java's syntax; ``group`` must have ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is matched whole either way; this form fails sooner.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{16,}\.eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
)
REDACTED = "[SECRET]"
#: Spans of a text that are worked on together.
BLOCK = 128
#: Bits of a long that hold postings.
WORD = 63

#: Parts of a pattern that this derivation reads; everything else ends a literal.
_TOKEN = re.compile(r"\(\?[a-z]*:|\(|\)|\||\[(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\.|[?*+]|"
                    r"\{\d+(?:,\d*)?\}|.", re.S)


def literal_alternatives(pattern: str) -> list[str]:
    """Texts that hold no match lack a literal of every entry.

    An entry is one alternative: its literal pieces, joined by NUL where
    anything may stand between them.
    """
    tokens, at = _TOKEN.findall(pattern), 0

    def branches() -> list[str]:
        nonlocal at
        found, current = [], [""]
        while at < len(tokens) and tokens[at] != ")":
            token = tokens[at]
            at += 1
            if token == "|":
                found, current = found + current, [""]
                continue
            if token[0] == "(":
                part = branches()
                at += 1
            elif len(token) == 1 and token not in ".^$":
                part = [token]
            elif len(token) == 2 and not token[1].isalnum():
                part = [token[1]]
            elif token.startswith("\\x"):
                part = [chr(int(token[2:], 16))]
            else:
                part = ["\0"]
            if at < len(tokens) and tokens[at][0] in "?*+{":
                times = tokens[at]
                at += 1
                if times == "?" and part != ["\0"]:
                    part = [*part, ""]
                elif times[0] in "?*" or times.startswith("{0"):
                    part = ["\0"]
                else:
                    part = [f"{p}\0" for p in part] if times == "+" else ["\0"]
            current = [a + b for a in current for b in part]
        return found + current

    return [re.sub("\0+", "\0", x) for x in branches()]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The pattern's alternatives as sets of lower-case trigrams, all of which a match has.

    Empty if some alternative has none, so that the rule must scan every text.
    """
    sets = {frozenset(piece[i:i + 3] for piece in x.lower().split("\0")
                      for i in range(len(piece) - 2)) for x in literal_alternatives(pattern)}
    if not all(sets):
        return []
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``id, kinds``: for each document with any, the indexed rules that may match it."""
    queries = [(r.kind, s) for r in rules for s in trigram_query(r.pattern)]
    wanted = sorted({t for _, s in queries for t in s})
    lowered = docs.where(F.col("id").isNotNull()).select("id", F.lower("text").alias("lowered"))
    postings = lowered.select("id", F.explode(F.array_compact(F.array(*[
        F.when(F.contains("lowered", F.lit(t)), F.lit(i)) for i, t in enumerate(wanted)])))
        .alias("trigram"))
    # A document's postings meet as bits, WORD of them to a long, before the shuffle.
    words = [F.bit_or(F.when(F.floor(F.col("trigram") / WORD) == w,
                             F.expr(f"shiftleft(1L, trigram % {WORD})")).otherwise(F.lit(0)))
             .alias(f"held{w}") for w in range(len(wanted) // WORD + 1)]
    held = postings.groupBy("id").agg(*words)

    def within(s: frozenset[str]) -> Column:
        masks = [sum(1 << i % WORD for i, t in enumerate(wanted) if t in s and i // WORD == w)
                 for w in range(len(words))]
        return reduce(Column.__and__, [F.col(f"held{w}").bitwiseAND(F.lit(m).cast("long")) == m
                                       for w, m in enumerate(masks)])

    kinds = F.array_distinct(F.array_compact(F.array(*[
        F.when(within(s), F.lit(kind)) for kind, s in queries])))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _blocks(values: Column, work: Callable[[Column, Column], Column]) -> Column:
    """``work`` on each run of BLOCK values and what lies before it; steps that look back over
    their own run only take a time in proportion to the values."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda b: work(F.slice(values, b * BLOCK + 1, F.lit(BLOCK)),
                                               F.slice(values, F.lit(1), b * BLOCK)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, not again at every step of a function over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def _spans(rule: Rule, rank: int) -> Column:
    """The rule's spans from its columns of matches and of the texts around them."""
    kind = "array<struct<start:int,rank:int,kind:string,end:int>>"
    matches, values = F.col(f"match_{rule.kind}"), F.col(f"value_{rule.kind}")
    pieces = F.slice(F.split("text", F.lit(rule.pattern), -1), 1, F.size(matches))
    # A match ends where the lengths of all pieces and matches up to it add up to.
    lengths = F.zip_with(pieces, matches, lambda p, m: F.char_length(p) + F.char_length(m))

    def added_up(lengths: Column, totals: Column) -> Column:
        before = F.transform(totals, lambda _, b: _total(F.slice(totals, F.lit(1), b)))
        return F.flatten(F.zip_with(_blocks(lengths, lambda own, _: own), before, lambda own, start: (
            F.transform(own, lambda _, i: start + _total(F.slice(own, F.lit(1), i + 1))))))

    ends = _let(lengths, lambda lengths: _let(_blocks(lengths, lambda own, _: _total(own)),
                                              lambda totals: added_up(lengths, totals)))
    spans = F.zip_with(F.arrays_zip(matches.alias("match"), values.alias("value")), ends, lambda m, end: (
        F.when(F.char_length(m["value"]) >= rule.least, F.struct(
            (end - F.char_length(m["match"])).alias("start"), F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"), end.alias("end")))))
    return F.when(F.size(matches) > 0, F.array_compact(spans).cast(kind)).otherwise(
        F.array().cast(kind))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row, text, spans``: each document's other columns, text, and secrets in order.

    ``row`` is a struct, so the names of its columns can't clash with those made here.
    """
    indexed = [r.kind for r in rules if trigram_query(r.pattern)]
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    own = docs.select(others.alias("row"), F.col(id_col).alias("id"),
                      F.coalesce(text_col, F.lit("")).alias("text"))
    found = (own.join(candidates(plain, rules), "id", "left")
             .withColumn("kinds", F.when(F.col("id").isNull(), F.array(*map(F.lit, indexed)))
                         .otherwise(F.col("kinds"))))
    columns = {}
    for r in rules:
        source = (F.when(F.array_contains("kinds", r.kind), F.col("text"))
                  if r.kind in indexed else F.col("text"))
        for name, group in (("match", 0), ("value", r.group)):
            columns[f"{name}_{r.kind}"] = F.regexp_extract_all(source, F.lit(r.pattern),
                                                               F.lit(group))
    found = found.withColumns(columns)
    spans = found.withColumns({f"spans_{r.kind}": _spans(r, i) for i, r in enumerate(rules)})
    every = F.array_sort(F.concat(*[F.col(f"spans_{r.kind}") for r in rules]))
    return spans.select("row", "text", every.alias("spans"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = REDACTED) -> Column:
    """The text with every stretch of overlapping spans replaced by ``mark``."""
    def last_end(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda at, s: F.greatest(at, s["end"]))

    def cut(own: Column, start: Column, part: Column) -> Column:
        """``part``, the text from ``start`` to the end of its own spans, without them."""
        def step(done: Column, s: Column) -> Column:
            first, end = s["start"] - start, s["end"] - start
            between = F.substring(part, done["at"] + 1, first - done["at"])
            return F.struct(F.greatest(done["at"], end).alias("at"),
                            F.when(first >= done["at"], F.concat(done["out"], between, F.lit(mark)))
                            .otherwise(done["out"]).alias("out"))

        return F.aggregate(own, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda done: done["out"])

    def clean(own: Column, before: Column) -> Column:
        return _let(last_end(before), lambda start: _let(
            F.substring(text, start + 1, last_end(own) - start), lambda part: cut(own, start, part)))

    def whole(spans: Column) -> Column:
        rest = F.substring(text, last_end(spans) + 1, F.char_length(text))
        return F.concat(F.array_join(_blocks(spans, clean), ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(_let(spans, whole))
