"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assignments, access keys and long hexadecimal strings.  Secrets of
other shapes are found by what they have in common: their characters follow each other at
random.  Two character Markov models, one of known secrets and one of ordinary words and
identifiers, score every long token; where the log-likelihood ratio favours the random
model clearly, the token is reported too.
"""

from __future__ import annotations

import hashlib
import importlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import column_values, record_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Shortest value of an assignment that counts as a secret.
VALUE_LENGTH = 6
KINDS = ("assign", "access", "hex", "random")
#: What the Markov models score: unbroken runs of the characters that keys are made of.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Ordinary words for training; as short as words are, since long ones are rare.
WORD = re.compile(r"[A-Za-z0-9_-]{4,}")
#: Modules of Python's standard library whose names are samples of identifiers.
IDENTIFIERS_OF = (
    "ast asyncio collections configparser csv datetime decimal email.message errno functools http.client inspect json "
    "logging.handlers os pathlib pickle signal socket ssl statistics string subprocess tarfile threading tokenize typing "
    "unittest.mock urllib.request zipfile").split()
#: How much each training sample counts, in transitions, whatever its size.
WEIGHTS = {"random": 5_000, "words": 60_000, "identifiers": 60_000, "dates": 6_000, "rules": 10_000}


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and without overlap within a kind."""
    spans = [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LENGTH]
    spans += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def transitions(tokens: list[str]) -> np.ndarray:
    """Counts of (character, next character) over ASCII tokens, as a flat 128 x 128 table."""
    # The blank between tokens keeps the end of one from meeting the start of the next.
    codes = np.frombuffer(" ".join(tokens).encode("ascii", "replace"), np.uint8).astype(np.int64)
    steps = codes[:-1] * 128 + codes[1:]
    return np.bincount(steps[(codes[:-1] != 32) & (codes[1:] != 32)], minlength=128 * 128)


def compounds(words: list[str]) -> list[str]:
    """Words joined by four, as identifiers, paths and titles in links are made of them."""
    found = []
    for i in range(0, len(words) - 3, 4):
        four = words[i:i + 4]
        lower = "_".join(four).lower()
        found += [lower, lower.upper(), lower.replace("_", "-"), lower.replace("_", "/"), "".join(map(str.capitalize, four))]
    return found


@lru_cache(maxsize=1)
def ordinary_samples() -> dict[str, np.ndarray]:
    """Transitions in long tokens that any corpus may hold: identifiers, dates and numbers, and ruled lines."""
    names = set()
    for module in map(importlib.import_module, IDENTIFIERS_OF):
        names |= set(vars(module)).union(*(dir(value) for value in vars(module).values() if isinstance(value, type)))
    dates = [f"{year}-{month:02d}-{day:02d}" for year in range(1990, 2040) for month in range(1, 13) for day in range(1, 29)]
    return {"identifiers": transitions(sorted(name for name in names if not name.startswith("__"))),
            "dates": transitions([*dates, *["0123456789"] * 3000]), "rules": transitions([mark * 40 for mark in "-=_+/"])}


def weighed(name: str, counts: np.ndarray) -> np.ndarray:
    return counts * (WEIGHTS[name] / max(1, counts.sum()))


class RandomnessModel:
    """Log-likelihood ratio per character of a random string against ordinary text.

    ``random`` and ``words`` are transitions of known secrets and of a corpus' own words.
    """

    def __init__(self, random: np.ndarray, words: np.ndarray, threshold: float = 0.25):
        self.known = bool(random.sum())
        self.threshold = threshold
        ordinary = sum(weighed(name, counts) for name, counts in {"words": words, **ordinary_samples()}.items())
        self.ratio = (_log_probabilities(weighed("random", random)) - _log_probabilities(ordinary)).ravel()

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Long tokens that look random and overlap none of the spans in ``taken``."""
        found = []
        for match in TOKEN.finditer(text) if self.known else ():
            start, end = match.span()
            if any(start < s.end and s.start < end for s in taken):
                continue
            codes = np.frombuffer(match[0].encode(), np.uint8).astype(np.int64)
            if self.ratio[codes[:-1] * 128 + codes[1:]].mean() > self.threshold:
                found.append(Span(start, end, "random"))
        return found


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Transition probabilities over the 66 characters of tokens, smoothed by half a count."""
    table = counts.reshape(128, 128) + 0.5
    return np.log(table / (table.sum(axis=1, keepdims=True) - 0.5 * (128 - 66)))


def trained_model(docs: DataFrame, training_documents: int = 50_000, threshold: float = 0.25) -> RandomnessModel:
    """Fit both Markov models on a sample of about ``training_documents`` documents.

    The labels come from the fixed patterns: the values they find are samples of random
    strings, the other words samples of ordinary ones, also joined as in identifiers.  Long
    tokens teach nothing, since they may be the secrets to be found.  Only two tables of
    128 x 128 counts leave each task.  Documents are chosen by a hash of their doc_id.
    """
    share = min(1.0, training_documents / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {label: np.zeros(128 * 128, np.int64) for label in (True, False)}
        for batch in batches:
            for text in column_values(batch, "text"):
                spans = pattern_spans(text or "")
                secrets = [w for s in spans for w in WORD.findall(text[s.start:s.end].split("=")[-1].split(":")[-1])]
                tables[True] += transitions(secrets)
                last, plain = 0, []
                for s in spans:
                    plain.append(text[last:s.start])
                    last = max(last, s.end)
                words = WORD.findall(TOKEN.sub(" ", " ".join([*plain, (text or "")[last:]])))
                tables[False] += transitions(words + compounds(sorted(set(words))))
        for label, table in tables.items():
            steps = np.flatnonzero(table)
            yield pa.record_batch([pa.array(np.full(len(steps), label)), pa.array(steps), pa.array(table[steps])],
                                  names=["random", "step", "n"])

    tables = {label: np.zeros(128 * 128, np.int64) for label in (True, False)}
    for label, step, n in (chosen.select("text").mapInArrow(counted, "random boolean, step long, n long")
                           .groupBy("random", "step").agg(F.sum("n")).collect()):
        tables[label][step] = n
    return RandomnessModel(tables[True], tables[False], threshold)


def secret_spans(docs: DataFrame, model: RandomnessModel | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the secrets in its whole text.

    Returns doc_id, the numbers n_assign, n_access and n_hex, base_sha256 (of the pattern spans)
    and spans (all of them), both written as kind:start:end in code points and joined by
    commas, and n_random.  NULL and empty texts have no spans; repeated rows are scanned alike.
    Other columns of ``docs`` are ignored.  Without known secrets to learn from, the model
    reports nothing.
    """
    model = model or trained_model(docs)
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS[:-1]),
                        ("base_sha256", pa.string()), ("spans", pa.string()), ("n_random", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                text = text or ""
                base = pattern_spans(text)
                spans = in_order(base + model.spans(text, base))
                *numbers, n_random = (sum(s.kind == kind for s in spans) for kind in KINDS)
                yield doc_id, *numbers, hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(spans), n_random

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: record_batches(rows(batches), schema),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")


def redacted(docs: DataFrame, model: RandomnessModel | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all other columns stay.

    Overlapping spans are replaced together.  NULL texts stay NULL.
    """
    model = model or trained_model(docs)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_mask(text, model, mask) for text in column_values(batch, "text")], pa.string())
                                   if field.name == "text" else column for field, column in zip(batch.schema, batch.columns)],
                                  names=batch.schema.names)

    return docs.mapInArrow(masked, docs.schema)


def _mask(text: str | None, model: RandomnessModel, mask: str) -> str | None:
    if not text:
        return text
    base = pattern_spans(text)
    parts, last = [], 0
    for start, end, _ in in_order(base + model.spans(text, base)):
        if start >= last:
            parts += [text[last:start], mask]
        last = max(last, end)
    return "".join([*parts, text[last:]])
