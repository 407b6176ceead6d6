"""Every stage of the corpus pipeline on documents made up for the test, odd rows among them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, pack string"


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(3, 9))) for _ in range(2000)]
    texts = {i: " ".join(draw.choices(words, k=draw.randint(60, 200))).capitalize() + "." for i in range(200)}
    texts[300] = texts[0].upper().lower()  # an exact copy of 0 but for case
    changed = texts[1].split()
    changed[30] = "altered"
    texts[301] = " ".join(changed)  # a near copy of 1
    # A credential made up for the test.
    texts[302] = " ".join(draw.choices(words, k=80)) + " password = h7Gk29sLq0Zx"
    texts |= {303: None, 304: "", 305: "too short", 306: "spam " * 400}
    return texts


def test_stages_take_effect_and_the_last_one_packs_what_is_left(spark, corpus):
    docs = spark.createDataFrame([(i, text, None, "x", len(text or ""), "x", "x") for i, text in corpus.items()], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, ""), name)
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(2, 200)) | {302}
    assert set(left["quality"]) == set(corpus) - {303, 304, 305, 306}
    assert set(left["exact_duplicates"]) == clean | {1, 300, 301}  # of equal texts, the largest doc_id stays
    assert set(left["near_duplicates"]) == clean | {1, 300}
    assert left["secrets"][302].endswith(" [secret]") and all(left["secrets"][i] == corpus[i] for i in range(2, 200))
    packed = defaultdict(list)
    for r in corpus_pipeline.training_sequences(spark, docs, "").collect():
        packed[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert {doc_id for rows in packed.values() for *_, doc_id in rows} == clean | {1, 300}
    for rows in packed.values():
        ends = [0]
        for offset, length, _ in sorted(rows):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_pipeline_runs_on_an_empty_table_and_on_rows_that_share_an_id(spark, corpus, tmp_path):
    rows = [(7, text) for text in list(corpus.values())[:40]] + [(None, corpus[50])]
    for name, held in {"none": [], "shared": rows}.items():
        spark.createDataFrame(held, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert bool(corpus_pipeline.run(spark, f"{tmp_path}/{name}").count()) == bool(held)
