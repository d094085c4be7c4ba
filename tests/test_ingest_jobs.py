from paddock import jobs


def test_one_delivery_of_a_dataset(spark, raw):
    lines = spark.read.parquet(f"{raw}/circuits.parquet").where("file_date = '2021-03-28'")
    got = jobs.ingest_circuits(spark, raw, "2021-03-28", "archive")
    assert got.select("circuit_id", "name").exceptAll(lines.select("circuitId", "name")).isEmpty()
    assert got.count() == lines.count()
    assert [tuple(r) for r in got.select("file_date", "data_source", "datasource", "env")
            .distinct().collect()] == [("2021-03-28", "archive", "archive", "Production")]


def test_a_dimension_ends_as_its_last_delivery(spark, raw):
    got = jobs.ingest_drivers(spark, raw)
    assert [r[0] for r in got.select("file_date").distinct().collect()] == ["2021-04-04"]
    assert dict(got.dtypes)["driver_id"] == "bigint"
