"""Operations on texts against plain Python versions, on texts made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tideline.llm import leakage, licences, mixing, neardup, secrets, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, score string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, ties and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "😀", "don't"]
    prose = [" ".join(pick.choices(words, k=pick.randint(30, 90))) for _ in range(40)]
    near = [re.sub(r"^\S+", "Changed", text) for text in prose[:10]]
    chain = [" ".join(f"c{i}" for i in range(first, first + 100)) for first in range(0, 60, 10)]
    odd = [None, "", " \n\t ", "one", "One", "one two three", "x " * 5000, "a.b\rc\x0bd  e"]
    return prose + near + prose[:5] * 3 + chain + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_links_behind_a_smaller_document_need_one_shared_band(spark):
    # Made-up texts: the last two are linked, share a single band, and the first is in it.
    words = [f"{letter}59" for letter in "abcdefgh"]
    rows = [(i, " ".join(words[:n])) for i, n in enumerate((6, 7, 8))]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 1}


def test_documents_that_share_a_passage(spark):
    """Made-up documents around one passage: most are similar at 0.5 to 0.74, some just above the bound."""
    chance = np.random.default_rng(8)
    passage = [f"common{i}" for i in range(100)]
    rows = []
    for doc in range(0, 600, 2):
        own = [f"own{doc}x{i}" for i in range(chance.integers(15, 45))]
        rows.append((doc, " ".join(passage + own)))
        if doc % 20 == 0:  # a near copy with its last words changed
            rows.append((doc + 1, " ".join(passage + own[:-chance.integers(1, 12)] + ["changed"])))
    sets = {doc: {tuple(words[i:i + 5]) for i in range(len(words) - 4)} for doc, text in rows for words in [text.split()]}
    parent = {doc: doc for doc in sets}

    def top(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                first, last = sorted((top(a), top(b)))
                parent[last] = first
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {doc: top(doc) for doc in sets}


def test_benchmark_leaks_equal_a_search_for_every_window(spark, docs, texts):
    items = {"a": texts[3], "b": " ".join(texts[4].split()[5:17]), "c": "ONE, two", "d": None, "e": "--", "f": texts[3]}
    windows = defaultdict(set)
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for name, text in items.items():
        words = re.findall(word, lowered(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i:i + 10])].add(name)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = re.findall(word, lowered(text)), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= own
        expected[i] = (len(words), len(hit), sorted(names), bool(hit))
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
             for r in leakage.benchmark_leaks(docs, table).collect()}
    assert found == expected
    assert leakage.benchmark_leaks(docs, table.limit(0)).where("contaminated").isEmpty()


def test_documents_without_an_id_can_leak(spark, tmp_path):
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    rows = [(None, "see one two three"), (None, "clean"), (0, "clean too"), (1, "one two three"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leakage.benchmark_leaks(docs, items).where("contaminated").collect()
    assert sorted((r.doc_id is None, r.n_words) for r in found) == [(False, 3), (True, 4)]
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "clean"), (0, "clean too"), (2, None)}


def test_mix_meets_its_targets_and_agrees_with_itself(docs, texts):
    plan = mixing.mix_plan(docs, weights=(1.0, 2.0), max_repeats=3).orderBy("doc_id").collect()
    assert plan == mixing.mix_plan(docs.repartition(5), weights=(1.0, 2.0), max_repeats=3).orderBy("doc_id").collect()
    assert [r["size"] for r in plan] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(sum(r["size"] for r in plan))
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r["size"] for r in rows) / 2
        assert all(0 <= r.taken <= 3 * r["size"] for r in rows)


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources, (1.0, 1.0, 2.0), 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 800.0, None: 270.0})


def test_secrets_at_their_places(spark):
    # Made-up credentials.
    key = "".join(random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48))
    rows = [(1, f"see {key} there"), (2, "😀 Password = 'abcdefghijkl' AKIA" + "Q" * 14), (3, None), (4, ""),
            (5, "token: api_key: abcdefghijklmnop"), (6, "0123456789abcdef0 AKIASHORT"), (7, "plain words " * 50)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("random", 4, 52)], 2: [("assign", 2, 26), ("access", 28, 46)], 3: [], 4: [], 5: [],
                     6: [("hex", 0, 17)], 7: []}


def test_short_random_keys_are_found_where_they_are_common(spark):
    # Made-up credentials.
    pick = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"use {''.join(pick.choices(letters, k=20))} here") for i in range(100)]
    rows += [(100 + i, f"{word} and so on") for i, word in enumerate(
        ("Internationalisation", "Misunderstandings", "characteristically", "Telecommunications", "12345678901234567"))]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
             if [(s.kind, s.start, s.end) for s in r.spans] == [("random", 4, 24)]}
    assert len(found) > 80 and max(found) < 100


def test_matches_are_located_as_python_finds_them(spark):
    # Made-up texts around made-up credentials.
    chance = random.Random(11)
    names = ["password", "PassWd", "SECRET", "toKen", "api_key", "APIkey", "pass", "tok en", "\u017fecret", "to\u212aen"]
    others = ["=", ": ", " = '", "\"", "=\"", "😀", "é", "\n", "abcdefabcdef", "0123456789abcdef", "AKIA" + "Q" * 14, "x-y_z", " "]
    texts = ["".join(chance.choices(names + others, k=chance.randint(1, 40))) for _ in range(300)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    kinds = {p.kind: (p.regex, p.group) for p in secrets.PATTERNS}
    found = docs.select("doc_id", *[secrets.located(F.col("text"), *p).alias(kind) for kind, p in kinds.items()]).collect()
    assigned = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    plain = {"assign": assigned, "access": re.compile("AKIA[A-Z0-9]{14,}"), "hex": re.compile("[0-9a-f]{16,}")}
    for row in found:
        for kind, (_, group) in kinds.items():
            expected = [(m.start(), m.end(), m[group]) for m in plain[kind].finditer(texts[row.doc_id] or "")]
            assert [tuple(m) for m in row[kind]] == expected, (kind, texts[row.doc_id])


def test_a_whole_match_is_collected_in_one_pass(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = docs.select(secrets.located(F.col("text"), "a+").alias("found"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_strings_are_translated_once_for_all_tests(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").withColumn("base", secrets._pattern_spans(F.col("text")))
    spans = secrets._random_spans(F.col("text"), F.col("base"), 0.01).alias("strings")
    plan = docs.select("base", spans)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", -_, +/)") == 1


def test_both_base64_alphabets_are_judged_alike(spark):
    # Made-up credentials.
    chance = random.Random(4)
    keys = ["".join(chance.choices("ABCDEFGHIJKLMabcdefghijklm0123456789+/", k=60)) for _ in range(20)]
    rows = [(i, f"use {key} here") for i, key in enumerate(keys)]
    rows += [(100 + i, text.replace("+", "-").replace("/", "_")) for i, text in rows]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == found[100 + i] for i in range(20)) and sum(map(bool, found.values())) > 20


def test_many_matches_in_one_text_take_seconds(spark):
    # Made-up random strings, alone and after words that announce a secret.
    chance = random.Random(3)
    words = ["".join(chance.choices("0123456789abcdef", k=20)) for _ in range(60_000)]
    text = " ".join(f"token={word}" if i % 3 == 0 else word for i, word in enumerate(words))
    begun = time.monotonic()
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - begun < 60
    starts = [m.start() for m in re.finditer(r"[0-9a-f]{16,}", text)]
    assert [s.start for s in row.base if s.kind == "hex"] == starts and len(row.base) == 80_000


def test_many_passages_in_one_text(spark):
    items = [(f"i{i}", " ".join(f"p{i}q{j}" for j in range(12))) for i in range(5_000)]
    text = " between ".join(passage for _, passage in items)
    row = leakage.benchmark_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id string, text string")).first()
    assert [tuple(p) for p in row.passages] == [(13 * i, 13 * i + 12) for i in range(5_000)] and row.n_items == 5_000


def test_licence_notices(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore text."), (2, "Licensed under the\nApache License,\nVersion 2.0"),
            (3, "The licence of poets is an old one."), (4, None), (5, "")]
    found = {r.doc_id: [n.licence for n in r.notices]
             for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


def test_licence_notices_within_longer_lines(spark):
    mit = licences.TEMPLATES["MIT"][2]
    rows = [(1, "Copyright 2024 Foo Bar Inc. Released under the MIT License."), (2, f"MIT License Copyright (c) Foo {mit} The above"),
            (3, "Our code is licensed under the Apache License, Version 2.0 and the data is licensed under CC BY 4.0 as well"),
            (4, "Released under the MIT License.\nThe text, too, is licensed under CC BY 4.0 by us, and the licence is old.")]
    found = {r.doc_id: [n.licence for n in r.notices]
             for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: sorted(names) for i, names in found.items()} == {
        1: ["MIT"], 2: ["MIT"], 3: ["Apache-2.0", "CC-BY-4.0"], 4: ["CC-BY-4.0", "MIT"]}


def test_every_template_names_its_own_licence(spark):
    cases = [(name, text) for name, notices in licences.TEMPLATES.items() for text in notices]
    rows = [(i, f"Some text.\n{text}\nMore of it.") for i, (_, text) in enumerate(cases)]
    found = {r.doc_id: {n.licence for n in r.notices}
             for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: {name} for i, (name, _) in enumerate(cases)}
    assert {"AGPL-3.0", "BSD", "CC0-1.0", "ISC", "LGPL-3.0", "Unlicense", "all rights reserved"} <= {n for n, _ in cases}


def test_toxicity_is_learnt_from_document_labels_and_located(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        sentences = [" ".join(pick.choices(words, k=8)) for _ in range(5)]
        if i % 4 == 0:
            sentences[2] = f"you {pick.choice(['grumbol', 'snarf'])} {sentences[2]}"  # made-up insults
        rows.append((i, ". ".join(sentences) + "."))
        labels.append((i, int(i % 4 == 0) if i % 50 else None))
    rows += [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(scored[i].predicted == int(i % 4 == 0) for i in range(400, 600))
    assert scored[600].score == scored[601].score == 0
    (span,) = scored[404].offending
    assert rows[404][1][span.start:span.end] == rows[404][1].split(". ")[2]
    kept = toxicity.without_toxic(docs.withColumn("score", F.lit("clash")), model)
    assert kept.count() == 452 and kept.columns == ["doc_id", "text", "score"]


def test_token_files_give_back_whole_text_encoding(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(1000, "a <|endoftext|> b"), (1001, "it's ΣΑΣ é́ x y \x1cz"), (-5, "first")], "doc_id long, text string"))
    every = {**dict(enumerate(texts)), **{r.doc_id: r.text for r in more.where("doc_id >= 1000 or doc_id < 0").collect()}}
    tokenizer = Tokenizer.from_file(file)
    expected, start = {}, 0
    for name in sorted(every):
        ids = np.array(tokenizer.encode(every[name] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected[name] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for wordwise in (True, False):
        path = str(tmp_path / f"tokens-{wordwise}")
        tokens.write_tokens(more, path, file, end_id=2, wordwise=wordwise, row_ids=500)
        found = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in tokens.read_tokens(spark, path).collect()}
        assert found == expected


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for size in (0, 1, 300, 1000):
        assert (tokens.from_planes(tokens.to_planes(ids[:size], block_ids=256)) == ids[:size]).all()


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit_toxicity(empty, labels)
    for result in (neardup.near_duplicates(empty), mixing.mix_plan(empty), mixing.mixed_documents(empty),
                   leakage.benchmark_leaks(empty, items), secrets.find_secrets(empty), licences.licence_notices(empty),
                   toxicity.score_toxicity(empty, model), tokens.token_files(spark, empty)):
        assert result.count() == 0
