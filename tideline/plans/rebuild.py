"""Nightly rebuild: every derived table for one ``as_of`` date, each after the tables it is built from.

Tables land under ``<target>/as_of=<date>/<table>/attempt=<run id>``.  A step
whose table already has a committed attempt (Spark's ``_SUCCESS`` marker) is
skipped, so a rebuild stopped half-way resumes where it stopped; an attempt
that never committed is left aside, never deleted or read.  The returning-customer
snapshot is the one incremental table: it lives under ``<target>/history`` and gets
one row per new ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from tideline.plans.tables import STEPS, Step
from tideline.session import tables_dir
from tideline.settings import DEFAULTS
from tideline.sources.readers import Sources
from tideline.sources.sinks import write_labels

# Columns that identify a person.
PERSONAL = frozenset({"user_id", "customer", "email", "receipt_email", "user_email", "firstname", "lastname", "phone",
                      "full_name", "user_pseudo_id", "buyer", "person_id"})


class Context:
    """Sources, the as_of date and the stored tables of one rebuild."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, target: str):
        self.spark = spark
        self.src = Sources(spark, root)
        self.as_of = as_of
        self.base = f"{target.rstrip('/')}/as_of={as_of.isoformat()}"
        self.history = f"{target.rstrip('/')}/history"
        self.run_id = uuid.uuid4().hex[:12]
        jvm = spark._jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.base).getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = jvm.org.apache.hadoop.fs.Path

    def committed(self, name: str) -> str | None:
        """Path of a committed attempt of a table, if any."""
        table = self._path(f"{self.base}/{name}")
        if not self._fs.exists(table):
            return None
        for status in self._fs.listStatus(table):
            attempt = status.getPath()
            if self._fs.exists(self._path(attempt, "_SUCCESS")):
                return attempt.toString()
        return None

    def table(self, name: str) -> DataFrame:
        path = self.committed(name)
        if path is None:
            raise RuntimeError(f"table {name} has not been built for {self.as_of}")
        return self.spark.read.parquet(path)

    def new_attempt(self, name: str) -> str:
        return f"{self.base}/{name}/attempt={self.run_id}"

    def input(self, name: str, built: Iterable[str]) -> DataFrame | Sources | str:
        """A step's input: a stored table, a raw source, all sources or the folder of growing tables."""
        if name in built:
            return self.table(name)
        return {"sources": self.src, "history": self.history}.get(name) or getattr(self.src, name)


def _build(ctx: Context, step: Step, built: Iterable[str], layer: str) -> str:
    inputs = [ctx.input(name, built) for name in step.inputs]
    result = step.build(*inputs, *[ctx.as_of] * step.dated)
    path = ctx.new_attempt(step.name)
    if step.partition_by:
        # Else every task writes a file into every folder, and all readers of the table open them.
        result = result.hint("rebalance", step.partition_by)
    writer = result.write.mode("errorifexists")
    if step.partition_by:
        writer = writer.partitionBy(step.partition_by)
    writer.parquet(path)
    write_labels(ctx.spark, path, {"origin": "nightly_rebuild", "layer": layer,
                                   "personal_data": "yes" if PERSONAL & set(result.columns) else "no"})
    return path


def rebuild(spark: SparkSession, root: str, as_of: dt.date, target: str, steps: tuple[Step, ...] = STEPS,
            stop_after: int | None = None, at_once: int = 4) -> list[tuple[str, str, str]]:
    """Build all tables, up to ``at_once`` side by side; returns (step, status, path) per step.

    ``stop_after`` ends the run after that many built steps (to rehearse a stop)."""
    ctx = Context(spark, root, as_of, target)
    by_name = {step.name: step for step in steps}
    graph = TopologicalSorter({step.name: [name for name in step.inputs if name in by_name] for step in steps})
    read = {name for step in steps for name in step.inputs}
    report = {name: ("pending", "") for name in by_name}
    started, running = 0, {}
    graph.prepare()
    with ThreadPoolExecutor(at_once) as pool:
        while graph.is_active():
            for name in graph.get_ready():
                done = ctx.committed(name)
                if done is not None:
                    report[name] = ("skipped", done)
                    graph.done(name)
                elif stop_after is None or started < stop_after:
                    started += 1
                    layer = "staging" if name in read else "reporting"
                    running[pool.submit(_build, ctx, by_name[name], by_name, layer)] = name
            for future in wait(running, return_when=FIRST_COMPLETED).done if running else ():
                name = running.pop(future)
                report[name] = ("built", future.result())
                graph.done(name)
            if not running and stop_after is not None and started >= stop_after:
                break
    return [(name, *outcome) for name, outcome in report.items()]


def nightly_rebuild(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of,
                    target: str | None = None) -> DataFrame:
    """Rebuild every derived table for ``as_of``; returns the step report.

    A date that was finished stays as it is; name another ``target`` to build it anew."""
    report = rebuild(spark, root, as_of, target or f"{tables_dir(spark, root)}/nightly")
    return spark.createDataFrame(report, "step string, status string, path string")
