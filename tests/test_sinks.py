import datetime as dt

from tideline.sources import sinks


def test_labels_are_stored_beside_the_table(spark, tmp_path):
    df = spark.range(3)
    table = str(tmp_path / "t")
    first = sinks.write_table(df, table, labels={"origin": "app", "layer": "reporting"})
    assert sinks.read_labels(spark, table) == {"layer": "reporting", "origin": "app"}
    second = sinks.write_table(spark.range(5), table)
    assert sinks.latest_version(spark, table).rsplit("/", 1)[-1] == second.rsplit("/", 1)[-1]
    assert sinks.read_table(spark, table).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_a_replayed_batch_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "live")
    assert sinks.write_batch(spark.range(2), table, 0) is not None
    assert sinks.write_batch(spark.range(9), table, 0) is None
    sinks.write_batch(spark.range(4), table, 1)
    assert sinks.read_table(spark, table).count() == 4


def test_incremental_append_adds_only_newer_rows(spark, tmp_path):
    path = str(tmp_path / "inc")
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, v int")
    assert sinks.append_incremental(rows, path, "d") is None
    sinks.append_incremental(rows, path, "d")
    assert spark.read.parquet(path).count() == 2
    more = rows.unionByName(spark.createDataFrame([(dt.date(2024, 1, 3), 3)], "d date, v int"))
    sinks.append_incremental(more, path, "d")
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2, 3]
