"""Periods of validity and versions of tables without a key."""

from collections import Counter

from pyspark.sql import functions as F

from paddock.operators.periods import validity_periods
from paddock.operators.versions import VersionedRows


def test_periods(spark):
    sent = {"a": {1: "x", 2: "y", 3: None, 4: "q"}, "b": {1: "x", 3: None, 4: "Q"},
            "c": {1: "z", 2: "y", 3: None, 4: "q"}, "d": {1: "x", 2: "y"}}
    rows = [(k, v, day) for day, values in sent.items() for k, v in values.items()]
    table = spark.createDataFrame(rows + rows[:2], "id int, v string, day string")
    found = {tuple(r) for r in validity_periods(table, ["id"], "day", ["v"]).collect()}
    assert found == {(1, "x", "a", "c"), (1, "z", "c", "d"), (1, "x", "d", None), (2, "y", "a", "b"),
                     (2, "y", "c", None), (3, None, "a", "d"), (4, "q", "a", "b"), (4, "Q", "b", "c"),
                     (4, "q", "c", "d")}


def test_rows_without_a_key(spark, scratch):
    rows = [(1, "a"), (1, "a"), (2, None), (None, None), (None, None), (3, "c")]
    lines = spark.createDataFrame(rows, "n int, t string")
    table = VersionedRows(spark, f"{scratch}/t", lines.schema)
    table.write(lines)
    table.update(1, F.col("n") <= 2, {"t": F.lit("a")})
    table.delete(2, F.col("t") == "a")
    table.restore(3, earlier=0)
    table.delete(4, F.col("n") > 99)
    updated = [(1, "a"), (1, "a"), (2, "a"), (None, None), (None, None), (3, "c")]
    states = [rows, updated, updated[3:], rows, rows]
    for version, expected in enumerate(states):
        assert Counter(map(tuple, table.as_of(version).collect())) == Counter(expected)
    # Writing a version again, as after a stop, replaces it.
    table.delete(4, F.col("n") == 3)
    assert table.as_of(4).count() == 5
    assert sorted(tuple(r) for r in table.history().collect()) == [
        (0, "WRITE", 6), (1, "UPDATE", 3), (2, "DELETE", 3), (3, "RESTORE", 3), (4, "DELETE", 1)]
