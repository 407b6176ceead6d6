"""Document quality by weak supervision.

Single rules are unreliable, so none of them rejects a document alone.  Each rule votes
for or against a document or abstains.  Expectation-maximisation over the vote patterns
estimates how accurate each rule is without any labels, and a document is judged by the
posterior probability that it is good, given all votes.

All work on texts is done by built-in column functions.  The fit reads the counts of vote
patterns, at most 3^7 rows whatever the size of the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import staged

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
DOCUMENTS_PER_ADDED_VOTE = 10_000
#: The fit looks ahead every so many rounds, once it has gone on for longer than most do.
LOOK_AHEAD, LOOK_AHEAD_AFTER = 20, 500
#: Each rule: its name, when it votes for a document, and when against.
RULES = (
    ("symbols", "n_symbols * 50 <= n_words", "n_symbols * 10 > n_words"),
    ("vocabulary", "n_distinct * 2 >= n_words or n_words > 2000 and n_distinct * 10 > n_words * 2",
     "n_distinct * 10 < n_words * 3 and n_words <= 2000 or n_distinct * 20 < n_words"),
    ("repeats", "n_repeat_words = 0", "n_repeat_words * 100 > n_words * 15"),
    ("lines", "n_dup_lines = 0", "n_dup_lines * 10 > n_lines * 3"),
    ("letters", "n_letters * 100 >= word_chars * 93", "n_letters * 10 < word_chars * 9"),
    ("capitals", "n_capitals * 10 <= n_letters", "n_capitals * 10 > n_letters * 4"),
    ("word_length", "word_chars between n_words * 3 and n_words * 8", "word_chars < n_words * 2 or word_chars > n_words * 14"),
)


def _count(characters: str) -> Column:
    """How many characters of the text are in a class, written as inside [...] of a pattern."""
    return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))


def _pair_hashes(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` further on."""
    return F.zip_with(hashes, F.slice(hashes, distance + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated(placed: str) -> Column:
    """Places, in order, of the windows in the sorted column ``placed`` whose hash is not alone."""
    near = lambda x, i: F.get(F.col(placed), i)["h"].eqNullSafe(x["h"])
    again = F.filter(placed, lambda x, i: near(x, i + 1) | near(x, i - 1))
    return F.array_sort(F.transform(again, lambda x: x["i"]))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules read, from every whole text; NULL has no words.

    Words are separated by ASCII blanks.  ``n_repeat_words`` counts the words inside 8-word
    windows that occur more than once in the text, ``n_dup_lines`` the lines with a word
    that equal an earlier line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))

    # Doubling: hashes of 1, 2, 4 and then 8 words from each place on.
    hashed = split.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))
    for distance in (1, 2, 4):
        hashed = hashed.withColumn("windows", _pair_hashes(F.col("windows"), distance))
    hashed = hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    # Only texts in which a window occurs twice are sorted.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_windows = hashed.select("*", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")), placed).alias("placed"))
    found = sorted_windows.select("*", _repeated("placed").alias("places"))
    # Each window adds its words up to the next repeated window; the last one adds all.
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("end")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i + WINDOW - seen["end"])).alias("n"),
                                 (i + WINDOW).alias("end")),
        lambda seen: seen["n"])
    count = lambda value: value.cast("long")
    return found.select(
        "doc_id", count(F.size("words")).alias("n_words"),
        count(F.length("text") - _count(" \\x09-\\x0D")).alias("word_chars"),
        count(_count(SYMBOLS)).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        count(F.size("lines")).alias("n_lines"), count(F.size(F.array_distinct("words"))).alias("n_distinct"),
        count(_count("\\p{L}")).alias("n_letters"), count(_count("\\p{Lu}")).alias("n_capitals"))


class Accuracy(NamedTuple):
    """How often a rule that votes is right, on good and on bad documents."""

    on_good: float
    on_bad: float


def vote_weights(accuracy: Accuracy) -> dict[int, float]:
    """What a vote for, a vote against and an abstention add to the log odds of a good document."""
    on_good, on_bad = accuracy
    return {1: math.log(on_good / (1 - on_bad)), -1: math.log((1 - on_good) / on_bad), 0: 0.0}


def posterior(accuracies: list[Accuracy], good_share: float) -> Column:
    """Probability that a document is good, given its votes.  An abstention says nothing."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for (name, *_), accuracy in zip(RULES, accuracies):
        vote, weights = F.col(f"vote_{name}"), vote_weights(accuracy)
        odds += F.when(vote > 0, weights[1]).when(vote < 0, weights[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _ahead(before: list[float], last: list[float], now: list[float]) -> list[float]:
    """Where three successive estimates lead to if their steps go on shrinking at the same rate."""
    steps = [b - a for a, b in zip(last, now)]
    rate = math.hypot(*steps) / max(1e-300, math.dist(before, last))
    return [value + step * rate / (1 - rate) for value, step in zip(now, steps)] if rate < 1 else now


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 10_000,
                   tolerance: float = 1e-6) -> tuple[list[Accuracy], float]:
    """Each rule's accuracies and the share of good documents, from vote patterns and their numbers.

    Expectation-maximisation.  No rule is held to be worse than chance, and at least half of
    the documents to be good.  So votes for a document never count against it, and one
    against whom no rule votes is always kept.  An error is raised if ``rounds`` rounds don't
    settle the estimates; their number depends on the shares of the patterns, not on the corpus size.
    """
    accuracies, good_share = [Accuracy(0.95, 0.5)] * len(RULES), 0.8
    total = sum(n for _, n in patterns)
    # Right and wrong votes are added to each count, so no estimate is certain.  They grow with the
    # corpus: beside millions of documents a single vote would let rare patterns drift for ever.
    added = max(1, total / DOCUMENTS_PER_ADDED_VOTE)
    share = lambda right, votes: min(0.999, (right + added) / (votes + 2 * added))
    within = lambda value, least, most: min(most, max(least, value))
    path: list[list[float]] = []
    for done in range(1, 1 + rounds if total else 1):
        weights = [vote_weights(accuracy) for accuracy in accuracies]
        start = math.log(good_share / (1 - good_share))
        all_good, seen = 0.0, [[0.0] * 4 for _ in RULES]
        for votes, n in patterns:
            good = n / (1 + math.exp(-start - sum(weight[vote] for weight, vote in zip(weights, votes))))
            all_good += good
            for sums, vote in zip(seen, votes):
                if vote:
                    sums[0] += good * (vote > 0)
                    sums[1] += good
                    sums[2] += (n - good) * (vote < 0)
                    sums[3] += n - good
        fitted = []
        for sums in seen:
            on_good = max(0.5, share(*sums[:2]))
            fitted.append(Accuracy(on_good, max(1 - on_good, share(*sums[2:]))))
        moved = max(abs(a - b) for old, new in zip(accuracies, fitted) for a, b in zip(old, new))
        accuracies, good_share = fitted, min(0.99, max(0.5, all_good / total))
        if moved < tolerance:
            break
        path = [*path[-2:], [good_share, *(value for accuracy in accuracies for value in accuracy)]]
        if done > LOOK_AHEAD_AFTER and done % LOOK_AHEAD == 0:
            # Some mixes of patterns approach their estimates in thousands of ever smaller steps.
            good_share, *ahead = _ahead(*path)
            good_share = within(good_share, 0.5, 0.99)
            on_good = [within(value, 0.5, 0.999) for value in ahead[::2]]
            accuracies = [Accuracy(good, within(bad, 1 - good, 0.999)) for good, bad in zip(on_good, ahead[1::2])]
    else:
        if total:
            raise RuntimeError(f"the accuracies of the rules didn't settle in {rounds} rounds")
    return accuracies, good_share


def judged_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, least_posterior: float = 0.1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): measures, base_failed, posterior, kept.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent repeated words; they are never kept.  Any other is kept
    unless the chance that it is good is below ``least_posterior``: doubtful ones stay.  NULL and empty texts have no words and fail.
    Repeated rows are judged alike, other columns of ``docs`` are ignored.
    """
    measures = text_measures(docs)
    votes = [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).cast("int").alias(f"vote_{name}")
             for name, good, bad in RULES]
    voted = staged(measures.select("*", *votes), "votes")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Documents that fail anyway would only teach the fit what the two limits already know.
    patterns = voted.filter(~base_failed).groupBy(*(f"vote_{name}" for name, *_ in RULES)).count().collect()
    accuracies, good_share = fit_accuracies([(tuple(votes), n) for *votes, n in sorted(patterns)])
    kept = ~F.col("base_failed") & (F.col("posterior") >= least_posterior)
    return (voted.select("*", base_failed.alias("base_failed"), posterior(accuracies, good_share).alias("posterior"))
            .select(*measures.columns[:6], "base_failed", kept.alias("kept"), "posterior", *measures.columns[6:]))
