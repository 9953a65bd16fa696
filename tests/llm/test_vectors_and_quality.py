"""Whitening, vector codes and text quality against plain numpy and held-out labels."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from tideline.llm.codebooks import compressed_embeddings, compressed_vectors, nearest_entries
from tideline.llm.quality import fit_quality, quality_report, score_quality, text_statistics
from tideline.llm.spectrum import count_below, leading_eigenvectors
from tideline.llm.whitening import identity_error, whitened_embeddings, whitened_vectors
from tideline.llm.words import NOT_SPACE, WordHasher

VECTORS = "vec_id long, embedding array<float>, label int, values string, code string, whitened int"


def clean_rows(spark, root):
    """Ids, labels and vectors of the rows that count, by ascending id."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").toArrow().to_pylist()
    rows = [r for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    rows.sort(key=lambda r: r["vec_id"])
    return [r["vec_id"] for r in rows], [r["label"] for r in rows], np.array([r["embedding"] for r in rows], dtype=float)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_equal_plain_assignment(spark, folder):
    ids, labels, vectors = clean_rows(spark, data_dir(folder))
    parts = np.floor(1024 * vectors).astype(np.int64).reshape(len(ids), 4, 16).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for round_ in range(5):
        gaps = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(parts, books)]
        codes = [gap.argmin(axis=1) for gap in gaps]
        if round_ < 4:
            for part, book, code in zip(parts, books, codes):
                for entry in set(code):
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    errors = sum(gap.min(axis=1) for gap in gaps)
    by_label = {label: sum(int(e) for e, own in zip(errors, labels) if own == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    wanted = [(i, "".join(f"{code[at]:02x}" for code in codes), int(errors[at]), by_label[labels[at]], digest)
              for at, i in enumerate(ids)]
    found = compressed_embeddings(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_equally_near_entries_give_the_first():
    codes, errors = nearest_entries(np.array([[0, 0], [5, 5], [2, -3]]), np.array([[[1], [-1], [1]], [[5], [0], [5]]]))
    assert codes.tolist() == [[0, 1], [0, 0], [0, 1]] and errors.tolist() == [1, 16, 10]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitening_equals_full_decomposition(spark, folder):
    ids, _, vectors = clean_rows(spark, data_dir(folder))
    grid = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    count, sums = len(grid), grid.sum(axis=0)
    centred = grid - sums / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    wanted = (centred @ directions / np.sqrt(values))[:, ::-1][:, :32]
    rows = whitened_embeddings(spark, data_dir(folder)).toPandas().sort_values(["vec_id", "component"])
    found = rows["whitened"].to_numpy().reshape(count, 32)
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(rows["explained"][:32], values[::-1][:32] / values.sum(), rtol=1e-9)
    assert (rows["deviation"].to_numpy()[::32] == np.square(count * grid - sums).sum(axis=1)).all()
    assert (rows["n"] == count).all() and (rows["identity_error"] < 1e-9).all()
    assert rows["vec_id"].tolist() == np.repeat(ids, 32).tolist()


@pytest.mark.parametrize("values", [np.arange(40.0), np.repeat([5.0, 2.0, 0.0], [3, 20, 17]), 10.0 ** -np.arange(40),
                                    np.full(12, 3.0), np.r_[np.full(30, 1.0), 1 + 1e-9, 7]])
def test_eigenvectors_of_known_spectra(values):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 10)
    assert np.allclose(found, np.sort(values)[::-1][:10], atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())


def test_eigenvalues_are_counted_without_a_large_diagonal():
    chance = np.random.default_rng(4)
    for size in range(1, 12):
        half = chance.integers(-2, 3, (size, size)).astype(float)
        matrix = half + half.T
        np.fill_diagonal(matrix, 0)
        assert count_below(matrix, 0.3) == (np.linalg.eigvalsh(matrix) < 0.3).sum()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [nan]), (5, [-inf]), (None, [3.0]),
            (6, []), (7, [1e30, 0.0, 0.0, 0.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, None, "x", "y", 0) for i, v in rows], VECTORS)
    codes, books = compressed_vectors(vectors)
    found = sorted(((r["vec_id"] or 0, r["code"], r["error"]) for r in codes.collect()))
    assert [i for i, _, _ in found] == [0, 1, 1, 6, 7] and found[1] == found[2] and books.shape == (4, 5, 2)
    white, model = whitened_vectors(vectors)
    assert white.count() == 5 and model.explained.size == 2 and identity_error(white) < 1e-6


def test_vectors_without_rows_or_variance(spark):
    empty = spark.createDataFrame([], VECTORS)
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, "", "", 0) for i in range(3)], VECTORS)
    assert compressed_vectors(empty)[0].collect() == []
    assert {(r["code"], r["error"]) for r in compressed_vectors(equal)[0].collect()} == {("00000000", 0)}
    for vectors in (empty, equal):
        rows, _ = whitened_vectors(vectors)
        assert rows.collect() == [] and identity_error(rows) == 0


def test_held_out_quality(spark):
    root = data_dir("sf0.1")
    found = quality_report(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    judged = found.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("quality is not null")
    rows = judged.select("quality", "predicted").toPandas()
    assert len(rows) > 700
    assert rows[rows.quality == 1].predicted.mean() > 0.99 and rows[rows.quality == 0].predicted.mean() < 0.05


def test_quality_of_odd_documents(spark):
    texts = [None, "", "word", "one two two " * 200_000, "é" * 3_000_000, "\n\n\n", "word"]
    docs = spark.createDataFrame([(i % 6, t, 0.5, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score double, statistics string")
    statistics = text_statistics(docs)
    labels = spark.createDataFrame([(2, 1), (3, 0), (5, None), (None, 1), (4, 0)], "doc_id long, quality int")
    scores = {}
    for row in score_quality(statistics, fit_quality(statistics, labels)).collect():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        scores.setdefault(row["doc_id"], set()).add(row["score"])
    assert sorted(scores) == [0, 1, 2, 3, 4, 5] and scores[1] <= scores[0]
    for kept, score in ((labels.where("quality = 1"), 1.0), (labels.where("quality = 0"), 0.0), (labels.limit(0), 0.5)):
        one = score_quality(statistics, fit_quality(statistics, kept)).collect()
        assert len(one) == 7 and all(abs(r["score"] - score) < 1e-9 for r in one)
    assert text_statistics(docs.limit(0)).collect() == []


def test_long_texts_in_pieces_have_the_same_words():
    texts = pa.array(["a bc  " * 50, None, "x" * 700 + " yy", "short text", "", "éa " * 200])
    hasher = WordHasher(NOT_SPACE)
    whole, cut = [[] for _ in texts], [[] for _ in texts]
    for part in hasher.slices(texts):
        for row in range(part.rows):
            whole[part.first + row] += part.hashes[part.bounds[row]:part.bounds[row + 1]].tolist()
    for part in hasher.slices(texts, 64, cut_rows=True):
        for row in range(part.rows):
            cut[part.first + row] += part.hashes[part.bounds[row]:part.bounds[row + 1]].tolist()
    assert whole == cut
