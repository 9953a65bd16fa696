"""Mixing sources, on documents made up for the tests."""

import math
from collections import Counter

import pytest

import corpus_pipeline
from tideline.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"a": range(1, 90), "b": [5, 5, 5, 40, 200], "c": range(20, 60), "d": [3], None: [0, 0, 7, 8, 9]}
    rows = [(source, " ".join(["word"] * size)) for source, own in sizes.items() for size in own]
    rows = [(i, text, source, "mine", i, "old") for i, (source, text) in enumerate([*rows, ("a", None)])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, copy long, document string")


def balanced(sizes, target, most=3):
    """Rates by halving: the tilt at which the words taken reach the target."""
    def rates(tilt):
        return [min(most, math.exp(min(tilt * size, 9))) for size in sizes]

    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        taken = sum(rate * size for rate, size in zip(rates(middle), sizes))
        low, high = (middle, high) if taken < target else (low, middle)
    return rates(low)


def test_rates_are_the_balanced_ones(docs):
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == docs.count()
    total, weights, capped = sum(r.size for r in plan), {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, set()
    own = Counter()
    for r in plan:
        own[r.source] += r.size
    while True:  # share by weight, then again what goes beyond three times a source
        left = total - sum(3 * own[s] for s in capped)
        share = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and share * w > 3 * own[s]}
        if not over:
            break
        capped |= over
    for source, weight in weights.items():
        rows = [r for r in plan if r.source == source]
        target = 3 * own[source] if source in capped else share * weight
        assert all(r.target == pytest.approx(target) for r in rows)
        sized = [r for r in rows if r.size]
        assert [r.rate for r in sized] == pytest.approx(balanced([r.size for r in sized], target), rel=1e-3)
        assert all(abs(r.copies - r.rate) < 1 and r.taken == r.copies * r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)


def test_the_mix_repeats_whole_rows(spark, docs):
    plan = {r.doc_id: r.copies for r in mixing.mix_plan(docs).collect() if r.copies}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert Counter(r.doc_id for r in rows) == plan
    assert set(rows) <= set(docs.collect())


def test_a_pipeline_stage_keeps_one_near_copy_and_all_columns(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(3, words, "x"), (1, words + " end", "y"), (2, "something else", "z"), (4, None, "n"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted(rows[1:])
