import datetime as dt

from tideline.plans import rebuild


def test_next_day_appends_to_the_snapshot_history(spark, root, tmp_path):
    target = str(tmp_path / "warehouse")
    steps = tuple(s for s in rebuild.STEPS if s.name in ("order_items_wide", "allocation", "sales", "returning_snapshot"))
    rebuild.rebuild(spark, root, dt.date(2024, 6, 1), target, steps=steps)
    rebuild.rebuild(spark, root, dt.date(2024, 6, 2), target, steps=steps)
    history = spark.read.parquet(f"{target}/history/returning_snapshot")
    assert sorted(str(r.run_date) for r in history.collect()) == ["2024-06-01", "2024-06-02"]


def test_inputs_are_tables_or_sources():
    from tideline.plans.tables import STEPS
    from tideline.sources.schemas import SOURCES
    names = [step.name for step in STEPS]
    assert len(set(names)) == len(names) and not set(names) & set(SOURCES)
    assert {name for step in STEPS for name in step.inputs} <= {*names, *SOURCES, "sources", "history"}


def test_files_of_a_table_in_folders_do_not_grow_with_the_tasks(spark, root, tmp_path):
    from tideline.plans.tables import step
    rows = spark.range(0, 4000, 1, 40).selectExpr("id", "id % 3 as day")
    made = step("by_day", lambda _: rows, "sale_docs", partition_by="day")
    (_, _, path), = rebuild.rebuild(spark, root, dt.date(2025, 1, 1), str(tmp_path), steps=(made,))
    stored = spark.read.parquet(path)
    assert stored.count() == 4000 and len(stored.inputFiles()) == 3
