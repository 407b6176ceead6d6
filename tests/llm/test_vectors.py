"""Whitening and vector codes against plain numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.llm.codes import compressed, grown, nearest
from pitwall.llm.whitening import triangular_factor, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, n string, codes string, row string"


def table(spark, vectors):
    """``vectors`` as rows, between rows that have no usable vector, with columns that clash by name."""
    unusable = [None, [], [None] * 8, [float("nan")] * 8, [0.0] * 7 + [float("-inf")]]
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], i % 3 or None, "x", "x", "x")
            for i, v in enumerate([*unusable, *vectors])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "vec_id")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    near = draw.normal(size=(12, 8))[draw.integers(0, 12, 700)] + draw.normal(size=(700, 8)) * 0.05
    return np.concatenate([near, np.tile(near[:1], (300, 1)), -np.abs(near[:20])]).astype("float32")


def test_whitened_vectors_equal_the_eigenvectors_of_the_covariance(spark, vectors):
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    n, scaled = len(x), len(x) * x - x.sum(axis=0)
    variances, axes = np.linalg.eigh((scaled / n).T @ (scaled / n) / n)
    wanted = scaled / n @ axes[:, ::-1][:, :6] / np.sqrt(variances[::-1][:6])
    rows = sorted(whitened(table(spark, vectors), components=6).collect())
    assert [r.vec_id for r in rows] == list(range(5, 5 + n))
    got = np.array([r.whitened for r in rows])
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-9
    assert np.allclose(rows[0].explained, variances[::-1][:6] / variances.sum(), rtol=1e-9)
    assert [int(r.deviation) for r in rows] == (scaled**2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9


def test_directions_without_variance_have_no_component(spark, vectors):
    flat = vectors.copy()
    flat[:, 3] = 0.5
    flat[:, 5] = flat[:, 4]
    rows = whitened(table(spark, flat)).collect()
    assert {len(r.whitened) for r in rows} == {6} and rows[0].identity_error < 1e-9
    alike = whitened(table(spark, flat[:1].repeat(3, axis=0))).collect()
    assert [(r.whitened, int(r.deviation), r.identity_error) for r in alike] == [([], 0, 0.0)] * 3
    assert whitened(table(spark, [])).collect() == []
    with pytest.raises(Exception, match="different lengths"):
        whitened(table(spark, [[1.0], [1.0, 2.0]]).coalesce(1)).collect()


def test_factor_of_a_matrix_whose_product_is_singular_in_doubles():
    draw = np.random.default_rng(2)
    left, right = (np.linalg.qr(draw.normal(size=(rows, 10)))[0] for rows in (500, 10))
    spreads = 10.0 ** -np.arange(10)
    rows = left * spreads @ right.T

    def gram(factors):
        found = rows
        for factor in factors:
            found = np.linalg.solve(factor.T, found.T).T
        return found.T @ found

    assert np.allclose(np.linalg.svd(triangular_factor(gram, 500))[1], spreads, rtol=1e-6)


def lloyd(points, entries, parts, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    split = np.stack(np.split(points, parts, axis=1))
    books = split[:, :entries].copy()
    distances = lambda: ((split[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
    for _ in range(rounds):
        codes = distances().argmin(axis=-1)
        for part, entry in np.ndindex(*books.shape[:2]):
            own = split[part][codes[part] == entry]
            books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    return books, distances().argmin(axis=-1).T, distances().min(axis=-1).sum(axis=0)


@pytest.mark.parametrize("parts, entries, rounds, block", [(2, 16, 4, 100), (8, 5, 3, 64), (1, 3, 0, 4096)])
def test_codes_equal_plain_k_means(spark, vectors, parts, entries, rounds, block):
    books, codes, errors = lloyd(np.floor(vectors.astype(float) * 4096).astype(int), entries, parts, rounds)
    found, got_books = compressed(table(spark, vectors), parts, entries, rounds, block=block, leaf=4)
    assert found.columns == ["vec_id", "label", "n", "row", "codes", "error"]
    rows = sorted(found.collect(), key=lambda r: r.vec_id)
    assert np.array_equal(got_books, books)
    assert [r.codes for r in rows] == codes.tolist() and [r.error for r in rows] == errors.tolist()
    assert all((r.vec_id, r.label, r.n) == (i, i % 3 or None, "x") for i, r in enumerate(rows, 5))


def test_few_or_no_vectors_still_have_codes(spark, vectors):
    found, books = compressed(table(spark, vectors[:3]))
    assert books.shape == (8, 3, 1) and [r.error for r in found.collect()] == [0, 0, 0]
    assert compressed(table(spark, []))[0].collect() == []
    with pytest.raises(Exception, match="equal parts"):
        compressed(table(spark, vectors), parts=3)


def test_nodes_far_from_other_entries_are_assigned_whole():
    draw = np.random.default_rng(6)
    entries = draw.integers(-4096, 4096, (16, 8))
    tree = grown(entries[draw.integers(0, 16, 3000)] + draw.integers(-200, 200, (3000, 8)), 4)
    found = nearest(tree, entries)
    covered = (found.ends - found.starts).sum()
    assert covered + len(found.points) == len(tree.points) and covered > len(tree.points) / 2
    codes = ((tree.points[:, None] - entries) ** 2).sum(axis=-1).argmin(axis=1)
    assert np.array_equal(codes[found.points], found.point_entries)
    for start, end, entry in zip(found.starts, found.ends, found.node_entries):
        assert (codes[start:end] == entry).all()
