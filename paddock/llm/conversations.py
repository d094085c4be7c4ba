"""Repairs the order of roles in conversations with the cheapest edits.

After the repair a conversation is empty, or it is user and assistant in turn, a user first and
an assistant last, with at most one system row before them.  Roles are told by their initials.
For this a row is kept (K), given the other role (R) or deleted (D), and empty rows may be
inserted (I), at the cost in ``COSTS``.  Rows without any visible character and repeated rows
must go.  Keeping a row that breaks off, as it ends in none of ``. ! ?``, costs extra.  Of several
cheapest ways, the one whose letters come first in the alphabet is taken.

**Method.**  Rows are read in order.  For every state that the roles so far can be in, only the
best edits that lead there survive.  The survivors' edits form a tree in which every entry points
back to the one before it and knows how many follow.  Once a single entry follows the root, all
survivors share it: it is settled, leaves memory and becomes the root.  Equally cheap survivors are
told apart by all their edits since they parted.  A state that can't win any more, whatever
follows, is given up, so that survivors keep meeting.  A conversation of any length is therefore
read in one go; in memory are only the edits on which its later rows still decide.

**Odd rows.**  Rows are ordered by turn, those without one first, then by role and text.  A null role or
text counts as an empty one.  Rows with a null id form one conversation.  Other columns of the
input are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: Extra cost of a row that breaks off and isn't deleted.
BROKEN_OFF = 3
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# States by what was written last: nothing yet, a system row, a user's or an assistant's.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: What it may cost at most to go on from the second state as if it were the first.
_CATCH_UP = {("", "a"): COSTS["D"], ("", "u"): COSTS["D"] + COSTS["I"], ("s", "a"): 0,
             ("s", "u"): COSTS["I"]}


class Edit:
    """One entry of the tree: an edit and the row it writes, if any."""
    __slots__ = ("before", "after", "survives", "depth", "letter", "turn", "role", "text")

    def __init__(self, before: Edit | None, letter: str = "", turn: int | None = None,
                 role: str | None = None, text: str | None = None):
        self.before, self.letter, self.turn, self.role, self.text = before, letter, turn, role, text
        self.after: list[Edit] = []
        self.survives = True
        self.depth = before.depth + 1 if before else 0
        if before:
            before.after.append(self)


def _comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters up to ``a`` come before those up to ``b`` in the alphabet."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.letter)
            a = a.before
        else:
            right.append(b.letter)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """The cheapest edits of one conversation, settled row by row."""

    def __init__(self):
        self.root = Edit(None)
        self.survivors: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self._insert()

    def _offer(self, state: str, cost: int, edit: Edit) -> None:
        known = self.survivors.get(state)
        if known and (known[0] < cost or known[0] == cost and _comes_first(known[1], edit)):
            self._release(edit)
            return
        self.survivors[state] = cost, edit
        if known:
            self._release(known[1])

    @staticmethod
    def _release(edit: Edit) -> None:
        """Gives up a survivor, and the entries before it that only it followed."""
        edit.survives = False
        while not edit.survives and not edit.after and edit.before:
            edit.before.after.remove(edit)
            edit = edit.before

    def _insert(self) -> None:
        for state, letter in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if state in self.survivors:
                cost, edit = self.survivors[state]
                self._offer(letter, cost + COSTS["I"], Edit(edit, "I", None, ROLES[letter], ""))

    def add(self, turn: int | None, role: str, text: str, unwanted: bool,
            broken_off: bool) -> Iterator[Edit]:
        """Reads the next row; yields the edits that are settled by it."""
        earlier, self.survivors = self.survivors, {}
        extra = BROKEN_OFF if broken_off else 0
        for state, (cost, edit) in earlier.items():
            self._offer(state, cost + COSTS["D"], Edit(edit, "D", turn))
            if unwanted:
                continue
            for initial, following in _NEXT[state].items():
                if role[:1] == initial:
                    self._offer(following, cost + COSTS["K"] + extra, Edit(edit, "K", turn, role, text))
                elif initial in ROLES:
                    self._offer(following, cost + COSTS["R"] + extra,
                                Edit(edit, "R", turn, ROLES[initial], text))
        self._insert()
        for (state, other), catch_up in _CATCH_UP.items():
            if {state, other} <= self.survivors.keys() and (
                    self.survivors[state][0] > self.survivors[other][0] + catch_up):
                self._release(self.survivors.pop(state)[1])
        for _, edit in earlier.values():
            self._release(edit)
        yield from self._settled()

    def _settled(self) -> Iterator[Edit]:
        while len(self.root.after) == 1 and not self.root.survives:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root

    def finish(self) -> tuple[int, Iterator[Edit]]:
        """The cost of all edits, and those that weren't settled yet."""
        ends = [self.survivors[state] for state in ("", "a") if state in self.survivors]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and _comes_first(other, edit):
                cost, edit = other_cost, other
        rest = []
        while edit is not self.root:
            rest.append(edit)
            edit = edit.before
        return cost, reversed(rest)


class Conversation:
    """Reads one conversation's rows in order and counts what is wrong with them."""

    def __init__(self):
        self.repair = Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = self.cost = 0
        self.first = self.last = self.initial = None

    @property
    def gaps(self) -> int:
        """Turns missing between the first and the last."""
        return self.last - self.first + 1 - self.turns if self.turns else 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[Edit]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]
        end = text.rstrip(SPACE)[-1:]
        blank, truncated = not end, False
        if blank:
            self.blank += 1
        elif repeated:
            self.duplicate += 1
        elif end not in ".!?":
            truncated = True
            self.truncated += 1
        return self.repair.add(turn, role, text, blank or repeated, truncated)

    def finish(self) -> Iterator[Edit]:
        self.cost, rest = self.repair.finish()
        return rest


def _ordered(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turn, role, text, repeated``: each conversation in one partition and in order."""
    plain = rows.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))))
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    return (plain.withColumn("repeated", F.row_number().over(same) > 1)
            .repartition("id").sortWithinPartitions("id", "turn", "role", "text", "repeated"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(id, conversation, settled edits, whether it is complete)`` as the rows are read."""
    current, name = None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or row[0] != name:
                if current:
                    yield name, current, current.finish(), True
                current, name = Conversation(), row[0]
            yield name, current, current.add(*row[1:]), False
    if current:
        yield name, current, current.finish(), True


#: Results that are passed on together.
TOGETHER = 2000


def _passed_on(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, TOGETHER)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)],
            schema=schema)


def repair(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """``id, place, edit, turn, role, text``: every edit of every conversation in order.

    Without the deleted rows (D), whose role and text are null, these are the repaired
    conversations.  Inserted rows have no turn.
    """
    ordered = _ordered(rows, id_col, turn_col, role_col, text_col)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("id", first.schema.field("id").type), ("place", pa.int64()),
                            ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                            ("text", pa.string())])

        def found() -> Iterator[tuple]:
            place = 0
            for name, _, settled, complete in _conversations(chain([first], batches)):
                for edit in settled:
                    yield name, place, edit.letter, edit.turn, edit.role, edit.text
                    place += 1
                place = 0 if complete else place

        yield from _passed_on(found(), schema)

    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(
        edits, f"id {kind}, place long, edit string, turn long, role string, text string")


FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def assess(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and a digest of its repair.

    ``id``; the number of missing turns (``gaps``), of ``blank``, ``duplicate`` and
    ``truncated`` rows, a row counting once, and of neighbours with ``illegal`` roles; the
    repair's ``cost`` and letters (``audit``); ``repaired_sha256`` of the repaired rows as
    ``role:text``, joined by line breaks.
    """
    ordered = _ordered(rows, id_col, turn_col, role_col, text_col)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("id", first.schema.field("id").type), *((f, pa.int64()) for f in FAULTS),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def found() -> Iterator[tuple]:
            letters, digest, written = [], hashlib.sha256(), False
            for name, conversation, settled, complete in _conversations(chain([first], batches)):
                for edit in settled:
                    letters.append(edit.letter)
                    if edit.role is not None:
                        digest.update(f"{chr(10) * written}{edit.role}:{edit.text}".encode())
                        written = True
                if complete:
                    yield (name, *(getattr(conversation, f) for f in FAULTS), "".join(letters),
                           digest.hexdigest())
                    letters, digest, written = [], hashlib.sha256(), False

        yield from _passed_on(found(), schema)

    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(summaries, f"id {kind}, {', '.join(f'{f} long' for f in FAULTS)}, "
                                         "audit string, repaired_sha256 string")
