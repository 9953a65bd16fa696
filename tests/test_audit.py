import re

import pytest
from pyspark.sql import functions as F

from tideline.plans import reference_sql
from tideline.plans.audit import sources
from tideline.sources.readers import read_source
from tests.compare import assert_same_rows


def _typed(rel):
    return rel


def test_audit_matches_reference_sql(spark, root, duck):
    assert_same_rows(sources.raw_source_audit(spark, root), _typed(duck.sql(reference_sql("audit", "raw_source_audit"))))


def test_audit_on_odd_rows(spark, odd_root, odd_duck):
    got = sources.raw_source_audit(spark, odd_root)
    assert_same_rows(got, _typed(odd_duck.sql(reference_sql("audit", "raw_source_audit"))))
    assert got.where(F.col("rows") < F.col("distinct_keys") + F.col("null_keys")).count() == 0


def test_schema_change_is_refused(spark, root, tmp_path):
    df = spark.read.parquet(f"{root}/quality_scores.parquet").withColumn("score", F.col("score").cast("string"))
    df.write.parquet(str(tmp_path / "quality_scores.parquet"))
    with pytest.raises(sources.SchemaMismatch):
        sources.check_schema(spark, str(tmp_path), "quality_scores")


def test_null_keys_are_quarantined(spark, odd_root, tmp_path):
    sources.raw_source_audit_of(spark, odd_root, quarantine=str(tmp_path), tables=("charges", "web_events"))
    from tideline.sources.sinks import read_table
    assert read_table(spark, str(tmp_path / "charges")).where(F.col("id").isNotNull()).count() == 0


def test_whole_rows_are_not_shuffled(spark, root):
    audit = sources.audit_table(read_source(spark, root, "sale_docs"), "sale_docs", "_id")
    dealt_by = re.findall(r"hashpartitioning\((.*?), \d+\)", audit._jdf.queryExecution().executedPlan().toString())
    assert dealt_by and not any("offerings" in columns for columns in dealt_by)


def test_digests_are_equal_for_equal_rows_only(spark):
    # Made-up rows, some with bytes that are not valid UTF-8.
    values = {
        "text": ["null", "'a'", "'b'", "''", "'null'", "'\"}'", "cast(X'61FF' as string)", "cast(X'61FE' as string)"],
        "other": ["null", "'a'", "'b'"],
        "number": ["null", "0D", "-0D", "1.5D", "double('NaN')", "double('Infinity')"],
        "time": ["null", "timestamp_micros(1)", "timestamp_micros(2)", "timestamp_micros(1667091600000000)",
                 "timestamp_micros(1667095200000000)"],
        "nested": ["null", "named_struct('a', cast(null as double), 'b', cast(null as string))",
                   "named_struct('a', -0D, 'b', 'a')", "named_struct('a', 0D, 'b', 'a')"],
        "list": ["null", "array()", "array(null)", "array(named_struct('at', timestamp_micros(1), 'x', -0D))",
                 "array(named_struct('at', timestamp_micros(2), 'x', 0D))",
                 "array(named_struct('at', timestamp_micros(1), 'x', 0D))"],
    }
    kinds = {"text": "string", "other": "string", "number": "double", "time": "timestamp",
             "nested": "struct<a: double, b: string>", "list": "array<struct<at: timestamp, x: double>>"}
    rows = None
    for name, options in values.items():
        column = spark.range(1).select(F.explode(F.array(
            *[F.struct(F.expr(f"cast({v} as {kinds[name]})").alias(name)) for v in options])).alias("o")).select(f"o.{name}")
        rows = column if rows is None else rows.crossJoin(column)
    rows = rows.union(rows.limit(50))
    whole = rows.groupBy(*rows.columns).count()
    by_digest = rows.groupBy(sources.row_digest(rows).alias("digest")).count()
    assert whole.count() == by_digest.count() == 8 * 3 * 5 * 5 * 3 * 5
    sizes = [sorted(r["count"] for r in groups.select("count").collect()) for groups in (whole, by_digest)]
    assert sizes[0] == sizes[1]
