"""Repairs against a search from the last row back.  All chat turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

from paddock.llm import conversations as C

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(rows):
    """(cost, letters, repaired rows) for rows of (role, text, must go, breaks off)."""
    @cache
    def rest(i, state, inserted):
        ways = []
        if i == len(rows) and state in ("", "a"):
            ways.append((0, "", ()))
        for initial, role in (("u", "user"), ("a", "assistant")):
            if inserted < 2 and (state, initial) in NEXT:
                way = rest(i, NEXT[state, initial], inserted + 1)
                ways += [(way[0] + 3, "I" + way[1], ((role, ""), *way[2]))] if way else []
        if i < len(rows):
            role, text, gone, broken = rows[i]
            way = rest(i + 1, state, 0)
            ways += [(way[0] + 4, "D" + way[1], way[2])] if way else []
            for letter, new in (("K", role), ("R", "user"), ("R", "assistant")):
                if not gone and (state, new[:1]) in NEXT:
                    way = rest(i + 1, NEXT[state, new[:1]], 0)
                    cost = (0 if letter == "K" else 3) + 3 * broken
                    ways += [(way[0] + cost, letter + way[1], ((new, text), *way[2]))] if way else []
        return min(ways, default=None)
    return rest(0, "", 0)


def _expected(rows):
    """From (turn, role, text) rows in order."""
    counts, seen, marked, turns = dict.fromkeys(C.FAULTS, 0), set(), [], []
    for turn, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        gone, broken = not visible or (role, text) in seen, False
        if not visible:
            counts["blank"] += 1
        elif gone:
            counts["duplicate"] += 1
        elif visible[-1] not in ".!?":
            counts["truncated"] += 1
            broken = True
        seen.add((role, text))
        marked.append((role or "", text or "", gone, broken))
        turns += [turn] if turn is not None else []
    counts["illegal"] = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au")
                            for a, b in zip(marked, marked[1:]))
    counts["gaps"] = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts["cost"], audit, repaired = _cheapest(tuple(marked))
    text = "\n".join(f"{r}:{t}" for r, t in repaired)
    return (*counts.values(), audit, hashlib.sha256(text.encode()).hexdigest()), audit, repaired


def _order(row):
    return (row[0] is not None, row[0] or 0, row[1] or "", row[2] or "")


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(5)
    texts = ["Yes.", "no", "Why?", "", " \n", None, "é!", "cut off", "Go on. ", "a.", "b.", "c."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    talks = {None: [(1, "user", "Hi.")], -1: [(None, None, None)]}
    for i in range(700):
        turn, rows = 0, []
        for _ in range(rng.randint(1, 9)):
            turn += rng.choice([0, 1, 1, 1, 3])
            rows.append((None if rng.random() < 0.05 else turn, rng.choice(roles), rng.choice(texts)))
        talks[i] = sorted(rows, key=_order)
    table = spark.createDataFrame([(i, *r, "x") for i, rows in talks.items() for r in rows],
                                  "conv_id long, turn long, role string, text string, place string")
    expected = {i: _expected(rows) for i, rows in talks.items()}
    found = {r[0]: tuple(r[1:]) for r in C.assess(table.repartition(5)).collect()}
    assert found == {i: e[0] for i, e in expected.items()}
    edits = {}
    for r in sorted(C.repair(table).collect(), key=lambda r: r.place):
        edits.setdefault(r.id, []).append(r)
    assert {i: "".join(r.edit for r in rows) for i, rows in edits.items()} == {
        i: e[1] for i, e in expected.items()}
    assert {i: tuple((r.role, r.text) for r in rows if r.edit != "D") for i, rows in edits.items()
            } == {i: e[2] for i, e in expected.items()}


def _unsettled(repair):
    waiting, number = [repair.root], 0
    while waiting:
        waiting += waiting.pop().after
        number += 1
    return number


def test_a_long_conversation_stays_small_in_memory():
    repair, most, letters = C.Repair(), 0, 0
    rng = random.Random(1)
    for turn in range(50_000):
        role = rng.choice(["user", "assistant"])
        letters += sum(1 for _ in repair.add(turn, role, "Text.", rng.random() < 0.1, False))
        most = max(most, _unsettled(repair))
    _, rest = repair.finish()
    assert letters + sum(1 for _ in rest) >= 50_000
    assert most < 200


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.assess(table).count() == 0 and C.repair(table).count() == 0
