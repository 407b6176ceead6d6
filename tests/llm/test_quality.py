"""The fit of rule accuracies, on votes drawn from known ones, and text measures against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitwall.llm.quality import RULES, Accuracy, fit_accuracies, judged_quality


def drawn(truth: list[Accuracy], good_share: float, documents: int) -> list[tuple[tuple[int, ...], int]]:
    draw = random.Random(5)
    patterns: Counter = Counter()
    for _ in range(documents):
        good = draw.random() < good_share
        right = [draw.random() < (accuracy.on_good if good else accuracy.on_bad) for accuracy in truth]
        patterns[tuple(0 if draw.random() < 0.2 else 1 if each == good else -1 for each in right)] += 1
    return list(patterns.items())


def test_fit_recovers_known_accuracies():
    truth = [Accuracy(on_good, on_bad) for on_good, on_bad in
             ((0.97, 0.8), (0.95, 0.7), (0.99, 0.6), (0.9, 0.9), (0.93, 0.5), (0.98, 0.75), (0.85, 0.65))]
    assert len(truth) == len(RULES)
    fitted, good_share = fit_accuracies(drawn(truth, 0.8, 200_000))
    assert abs(good_share - 0.8) < 0.02
    for found, wanted in zip(fitted, truth):
        assert abs(found.on_good - wanted.on_good) < 0.02 and abs(found.on_bad - wanted.on_bad) < 0.03, (found, wanted)


def test_an_unsettled_fit_is_an_error_and_no_documents_are_none():
    with pytest.raises(RuntimeError, match="didn't settle"):
        fit_accuracies(drawn([Accuracy(0.9, 0.6)] * len(RULES), 0.7, 1000), rounds=2)
    assert fit_accuracies([])[1] == 0.8


def test_fit_settles_on_millions_of_documents():
    thousands = {(-1, 1, 1, 1, -1, 1, 0): 26, (-1, 1, 1, 1, -1, 1, 1): 140, (1, 1, -1, 0, 1, 1, 1): 16, (1, 1, 0, 0, 1, 1, 1): 57,
                 (1, 1, 1, 0, 1, 1, 1): 39, (1, 1, 1, 1, -1, 1, 1): 37, (1, 1, 1, 1, 0, 1, 1): 49, (1, 1, 1, 1, 1, 1, 1): 2600}
    fits = [fit_accuracies([(votes, n * size) for votes, n in thousands.items()], rounds=1000) for size in (10, 1000, 100_000)]
    for accuracies, good_share in fits:
        assert good_share == pytest.approx(fits[0][1], abs=1e-5)
        assert [tuple(each) for each in accuracies] == [pytest.approx(tuple(each), abs=1e-5) for each in fits[0][0]]


def test_fit_settles_on_a_mix_that_it_approaches_slowly():
    thousands = {(-1, 0, 1, 1, -1, 1, 1): 16, (-1, 1, 0, 0, -1, 1, 1): 7, (-1, 1, 1, 1, -1, 1, 1): 147, (-1, 1, 1, 1, 0, 1, 1): 13,
                 (1, -1, 1, 1, 1, 1, 1): 7, (1, 1, -1, -1, 1, 1, 1): 8, (1, 1, -1, 0, 1, 1, 1): 153, (1, 1, 1, 0, 1, 1, 1): 18,
                 (1, 1, 1, 1, -1, 1, 1): 237, (1, 1, 1, 1, 0, 1, 1): 376}
    patterns = [(votes, n * 1000) for votes, n in thousands.items()]
    accuracies, good_share = fit_accuracies(patterns)
    closer, closer_share = fit_accuracies(patterns, tolerance=1e-10)
    assert good_share == pytest.approx(closer_share, abs=2e-3)
    assert [tuple(each) for each in accuracies] == [pytest.approx(tuple(each), abs=2e-3) for each in closer]


def test_measures_equal_brute_force(spark):
    draw = random.Random(7)
    bits = ["a", "b", "É", "日本", "#", "$%", "\x0b", "\x85", "<|>", "word", "Word"]
    texts = ["".join(draw.choice(bits) + draw.choice([" ", "  ", "\n", "\t", "\r\n", "\n\n"]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    got = judged_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for r in got.collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(r)[:6] == (r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)
