"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit of the code a binary classifier over
character trigrams predicts whether a text's language has a one there, and the language
whose codeword fits the predictions best wins.  A wrong bit or two is corrected, since
codewords differ in many places.  Bits are weighed by how often they were right on texts
of the language in question (loss-weighted decoding).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import column_values, record_batches

FEATURES = 1 << 15
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: all splits of up to 6 languages, random ones of more."""
    if languages < 2:
        return np.empty((languages, 0))
    if languages <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)]
        return np.array(splits[1:], np.float64).T
    draw = np.random.default_rng(languages)
    bits = 10 * int(np.ceil(np.log2(languages)))
    return max((draw.choice([1.0, -1.0], (languages, bits)) for _ in range(200)),
               key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


def trigrams(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of a text, after lower-casing and joining runs of blanks."""
    codes = np.frombuffer(b" " + b" ".join(text.split()) + b" ", np.uint8).astype(np.uint32)
    joined = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # languages x bits

    def bits(self, text: bytes) -> np.ndarray:
        """Margin of each binary classifier: the mean log odds of the text's trigrams."""
        found = trigrams(text)
        total = np.zeros(self.weights.shape[1])
        for start in range(0, len(found), 1 << 14):
            total += self.weights[found[start:start + (1 << 14)]].sum(axis=0)
        return total / max(1, len(found))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether a second language fits nearly as well."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = self.bits(text.lower().encode())
        losses = (self.trust * np.log1p(np.exp(-8 * self.code * margins))).sum(axis=1)
        likely = np.exp(losses.min() - losses)
        likely /= likely.sum()
        best = int(likely.argmax())
        return self.languages[best], float(likely[best]), bool(likely[best] < 0.6)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, feature, n) over all texts; each task sends one row per pair at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(column_values(batch, "lang"), column_values(batch, "text")):
                table = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                found, n = np.unique(trigrams(text.lower().encode()), return_counts=True)
                table[found] += n
        for lang, table in counts.items():
            found = np.flatnonzero(table)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(table[found])],
                                  names=["lang", "feature", "n"])

    return (labelled.filter("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(counted, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def trained_languages(labelled: DataFrame, calibration_documents: int = 5000) -> LanguageModel:
    """Fit the binary classifiers on all of ``labelled`` (doc_id, text, lang).

    The driver receives one count for each language and trigram hash.  About
    ``calibration_documents`` documents, chosen by a hash, measure how far each bit can be
    trusted for each language.
    """
    counts: dict[str, np.ndarray] = {}
    for lang, feature, n in trigram_counts(labelled).toLocalIterator():
        counts.setdefault(lang, np.zeros(FEATURES))[feature] = n
    languages = sorted(counts)
    code = codewords(len(languages))
    shares = np.array([(counts[lang] + 0.5) / (counts[lang].sum() + 0.5 * FEATURES) for lang in languages]).reshape(len(languages), FEATURES)
    weights = np.empty((FEATURES, code.shape[1]))
    for bit, column in enumerate(code.T):
        weights[:, bit] = np.log(shares[column > 0].mean(axis=0)) - np.log(shares[column < 0].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.ones_like(code))
    if len(languages) > 1:
        model.trust = _trust(labelled, model, calibration_documents)
    return model


def _trust(labelled: DataFrame, model: LanguageModel, documents: int) -> np.ndarray:
    """How often each bit is right on each language, as weights that add up to one a language."""
    share = min(1.0, documents / max(1, labelled.count()))
    sample = labelled.filter("lang is not null and text is not null").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("lang", "text")
    place = {lang: i for i, lang in enumerate(model.languages)}

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros_like(model.code), np.zeros(len(place))
        for batch in batches:
            for lang, text in zip(column_values(batch, "lang"), column_values(batch, "text")):
                right[place[lang]] += model.bits(text.lower().encode()) * model.code[place[lang]] > 0
                seen[place[lang]] += 1
        rows = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(rows), pa.array(seen[rows]), pa.array(list(right[rows]), pa.list_(pa.float64()))],
                              names=["language", "seen", "right"])

    right, seen = np.ones_like(model.code), np.full(len(place), 2.0)
    for language, n, bits in sample.mapInArrow(checked, "language long, seen double, right array<double>").toLocalIterator():
        right[language] += bits
        seen[language] += n
    accuracy = right / seen[:, None]
    return accuracy / accuracy.sum(axis=1, keepdims=True) * accuracy.shape[1]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): held_out, lang_pred, score, ambiguous.

    Without ``model``, one is trained on the documents that are not held out and have a lang.
    Texts without a letter, NULL and empty ones among them, are ``und`` with score 0, and so
    is every text if there is nothing to learn from.  ``lang`` is only read for training.
    """
    model = model or trained_languages(docs.filter(~held_out()))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()),
                        ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text, out in zip(*(column_values(batch, name) for name in ("doc_id", "text", "held_out"))):
                yield doc_id, out, *shared.value.predict(text)

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        lambda batches: record_batches(rows(batches), schema),
        "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")
