from itertools import accumulate

from pyspark.sql import functions as F

from paddock.operators.ordered import blocks_around, blocks_within, with_rank, with_running_sum
from paddock.plans.presentation import of_seasons


def test_rank_shares_places_across_blocks(spark):
    values = [5.5, 5.5, 9.001, 9.002, 1.0, None, 5.499, None, -2.0, 9.002]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v double")
    got = {r["id"]: r["place"] for r in with_rank(df, "v", "place", 0.01).collect()}
    low = float("-inf")
    plain = [low if v is None else v for v in values]
    assert got == {i: 1 + sum(o > v for o in plain) for i, v in enumerate(plain)}
    assert with_rank(df.limit(0), "v", "place", 0.01).count() == 0


def test_running_sum_carries_over_blocks_and_null_groups(spark):
    rows = [(g, i if i else None, None if i < 2 else float(i)) for g in ("a", None)
            for i in range(10)]
    df = spark.createDataFrame(rows, "g string, n int, v double")
    block = F.coalesce(F.floor(F.col("n") / 3), F.lit(-1))
    got = with_running_sum(df, ["g"], block, ["n"], "v", "total").collect()
    sums = [None, None, *accumulate(map(float, range(2, 10)))]
    assert len(got) == len(rows)
    for r in got:
        assert r["total"] == sums[r["n"] or 0]


def test_few_blocks_make_up_a_long_stretch(spark):
    stretches = [(a, b) for a in range(1, 20) for b in range(a, 20)] + [(3, 1_000_000)]
    df = spark.createDataFrame(stretches, "a long, b long")
    got = df.select("a", "b", blocks_within(F.col("a"), F.col("b")).alias("blocks")).collect()
    around = {r.n: set(map(tuple, r.blocks)) for r in spark.range(1, 20).select(
        F.col("id").alias("n"), blocks_around(F.col("id"), F.lit(1_000_000)).alias("blocks")).collect()}
    assert len(got) == len(stretches)
    for r in got:
        blocks = list(map(tuple, r.blocks))
        assert len(blocks) <= 2 * (r.b - r.a + 1).bit_length()
        assert sum(2 ** level for level, _ in blocks) == r.b - r.a + 1
        for n, holding in around.items():
            assert len(holding & set(blocks)) == (r.a <= n <= r.b)


def test_season_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/rows"
    (spark.createDataFrame([(2019,), (2020,), (2021,), (None,)], "race_year int")
     .write.parquet(path))
    stored = spark.read.parquet(path)
    assert of_seasons(stored, {2020, None}).count() == 2
    assert of_seasons(stored, {None}).count() == 1
    assert of_seasons(stored, set()).count() == 0
    plan = of_seasons(stored, {2019, 2020})._jdf.queryExecution().toString()
    assert "PushedFilters: [In(race_year" in plan
