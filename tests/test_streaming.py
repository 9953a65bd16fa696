import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tideline.plans.finance.ledger import daily_balance_of
from tideline.plans.web.events import daily_visitors_of, load_events, checkout_steps_of
from tideline.plans.web.funnels import step_funnels_of
from tideline.sources.readers import read_source
from tideline.sources.sinks import read_table
from tideline.streaming import live
from tests.compare import assert_same_rows


def split_source(spark, root, name, folder, parts):
    """Copy a source into a folder of several files in a scrambled order, with
    every tenth row repeated, so it arrives as a stream of batches."""
    df = read_source(spark, root, name)
    noisy = df.unionByName(df.sample(fraction=0.1, seed=7))
    noisy.withColumn("_k", F.rand(seed=3)).orderBy("_k").drop("_k").repartition(parts) \
        .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def stop_after_first_batch(query, timeout=120):
    """Let a running query commit at least one micro-batch, then stop it."""
    waited = 0.0
    while not query.recentProgress and waited < timeout:
        time.sleep(0.5)
        waited += 0.5
    query.stop()


class _Rel:
    """Minimal stand-in exposing .df() like a DuckDB relation."""

    def __init__(self, sdf):
        self._pdf = sdf.toPandas()

    def df(self):
        return self._pdf


@pytest.fixture()
def stream_root(spark, root, tmp_path):
    folder = str(tmp_path / "src")
    split_source(spark, root, "web_events", folder, 6)
    split_source(spark, root, "ledger_entries", folder, 5)
    return folder


def test_live_visitors_survive_a_restart(spark, root, stream_root, tmp_path):
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # First run stops after a part of the files, the second resumes.
    q = live.live_daily_visitors_query(spark, stream_root, target, ck, max_files_per_trigger=2, available_now=False,
                                       processing_time="1 second")
    stop_after_first_batch(q)
    live.live_daily_visitors_query(spark, stream_root, target, ck, max_files_per_trigger=2)
    got = read_table(spark, target)
    want = daily_visitors_of(load_events(read_source(spark, root, "web_events"), start=dt.date(1900, 1, 1),
                                         as_of=dt.date(2100, 1, 1)))
    assert_same_rows(got.select("event_day", "visitors"), _Rel(want.select("event_day", "visitors")))


def test_live_funnels_equal_batch_funnels(spark, root, stream_root, tmp_path):
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    live.live_step_funnels_query(spark, stream_root, target, ck, max_files_per_trigger=2)
    got = read_table(spark, target)
    ev = load_events(read_source(spark, root, "web_events"), start=dt.date(1900, 1, 1), as_of=dt.date(2100, 1, 1))
    want = step_funnels_of(checkout_steps_of(ev))
    assert_same_rows(got.select(*want.columns), _Rel(want))


def test_streaming_balance_equals_batch_ledger(spark, root, stream_root, tmp_path):
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = live.streaming_daily_balance_query(spark, stream_root, target, ck, max_files_per_trigger=1,
                                           available_now=False, processing_time="1 second")
    stop_after_first_batch(q)
    live.streaming_daily_balance_query(spark, stream_root, target, ck, max_files_per_trigger=1)
    got = read_table(spark, target)
    want = daily_balance_of(read_source(spark, root, "ledger_entries"))
    assert_same_rows(got.select(*want.columns), _Rel(want))
