"""Exact and near duplicates against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import zstandard

from pitwall.llm import near
from pitwall.llm.components import star_components
from pitwall.llm.exact import exact_duplicates
from pitwall.llm.near import near_duplicates
from pitwall.llm.passages import Packer

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n ", None), (4, "Word", "x"), (5, "word", "x"), (6, "ÄB c", "x"), (7, "äb c", "x"),
       (7, "äb c", "x"), (None, "word", "x"), (8, "a b " * 30_000, "x")]
SCHEMA = "doc_id long, text string, kept string"


def family(draw: random.Random, first_id: int, size: int, words: int, edits: float) -> list[tuple[int, str]]:
    """Copies of one text, each with its own share of words replaced."""
    base = [f"w{draw.randrange(3000)}" for _ in range(words)]
    copies = []
    for i in range(size):
        share = edits * draw.random()
        copies.append((first_id + i, " ".join(f"w{draw.randrange(3000)}" if draw.random() < share else w for w in base)))
    return copies


def shingles(text: str | None, length: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def brute_components(rows: list[tuple[int, str]], length: int) -> dict[int, int]:
    sets = {doc_id: shingles(text, length) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicates_find_every_link(spark):
    draw = random.Random(5)
    rows = [*family(draw, 100, 250, 120, 0.25), *family(draw, 1000, 40, 300, 0.1), *family(draw, 2000, 30, 8, 0.5)]
    for length in (2, 5):
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
        assert {r.doc_id: r.component_id for r in got} == brute_components(rows, length)
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(text, length)) for i, text in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_in_blocks_bounded_by_shingles(spark, monkeypatch):
    rows = family(random.Random(8), 1, 120, 150, 0.3)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1000)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows, 2)


def test_near_duplicates_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    got = sorted(near_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got] == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True),
        (7, 1, 7, True), (7, 1, 7, True), (8, 2, 8, True), (None, 1, 4, False)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_exact_duplicates_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    got = sorted(exact_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got] == [
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 3, False), (5, 5, 3, True), (6, 6, 1, True),
        (7, 7, 2, True), (7, 7, 2, True), (8, 8, 1, True), (None, 5, 3, False)]
    assert got[4].text_sha256 == hashlib.sha256(b"word").hexdigest()
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_exact_duplicates_beyond_the_frequent_ones(spark):
    rows = [(i, f"text {i % 97}" if i % 3 else "hot") for i in range(3000)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), heavy=2, tracked=8).collect()
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def test_components_of_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 999), (999, 1000), (5, 5), (2000, 2002), (2001, 2002), (None, 3)]
    random.Random(1).shuffle(chain)
    got = dict(tuple(r) for r in star_components(spark.createDataFrame(chain, "u long, v long")).collect())
    want = {i: 0 for i in range(301)} | {999: 999, 1000: 999} | {i: 2000 for i in (2000, 2001, 2002)}
    assert got == want


def test_strings_of_a_large_bucket_are_told_apart():
    draw, packer, expand = random.Random(3), Packer(1), zstandard.ZstdDecompressor().decompress
    packer.add(1, 0, " ".join(str(draw.random()) for _ in range(60_000)).encode())
    (_, _, _, strings, about), _ = packer.rows(0)
    size = expand(strings).count(b"\n") + 1
    marks = np.frombuffer(expand(about), np.uint32, offset=8 * size)
    # Only strings with equal marks are compared word by word, and none of these are equal.
    assert len(marks) == size > 8000 and size - len(np.unique(marks)) < 5
