"""Near duplicates: MinHash signatures, banding, exact confirmation, connected components.

1. One pass over the texts hashes each document's word shingles and keeps the minima of
   many universal hash functions.  Documents with equal shingle sets become one class, so
   thousands of copies cost as much as one.
2. Signatures are cut into bands.  In each band, documents with equal values meet in a
   bucket; every member is compared with the bucket's smallest document, first by
   signature, then on the full sets.  That is one pair per member, not all pairs.
3. Members that stay apart from the rest of their bucket could still match another member.
   These few are compared with the whole bucket in the same way, in blocks of a bounded
   number of documents and shingles.
4. Confirmed links go through large-star and small-star steps.

A pair at the threshold of 0.8 misses all 32 bands of 4 minima once in 20 million cases, and
fails the check of signatures about as rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import star_components
from pitwall.llm.shared import column_values, possible_members, record_batches, staged, whole_text

BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Signatures may agree this much less than the threshold asks for: more than five standard errors.
SIGNATURE_MARGIN = 0.2
#: What a block of documents that ask, or that answer, holds on average at most.
QUERY_BLOCK, TARGET_BLOCK, BLOCK_SHINGLES = 256, 2048, 1 << 22


class WordHashes(dict):
    """64-bit hashes of words; starts anew when full, so its memory is bounded."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


@lru_cache(maxsize=1)
def universal_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the functions x -> (a x + b) mod 2^64, of which the top 32 bits count."""
    draw = np.random.default_rng(2024)
    factors = draw.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], draw.integers(0, 1 << 63, HASHES, dtype=np.uint64)[:, None]


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, with A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    length = min(words_each, len(words))
    shingles = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(shingles)]
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    factors, offsets = universal_hashes()
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (factors * shingles[start:start + 1024] + offsets).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _signatures(words_each: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("minima", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                shingles = shingle_set(text, words_each)
                if len(shingles):
                    yield (doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                           signature(shingles).tobytes())
                else:
                    yield doc_id, 0, None, None

    return lambda batches: record_batches(rows(batches), schema, 2048)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (bucket, doc_id) for each band of each signature."""
    for batch in batches:
        minima = column_values(batch, "minima")
        if not minima:
            continue
        doc_ids = np.repeat(np.array(column_values(batch, "doc_id"), np.int64), BANDS)
        width = BAND_ROWS * 4
        buckets = np.fromiter((xxhash.xxh3_64_intdigest(m[i * width:(i + 1) * width], seed=i)
                               for m in minima for i in range(BANDS)), np.uint64, len(doc_ids))
        yield pa.record_batch([pa.array(buckets.view(np.int64)), pa.array(doc_ids)], names=["bucket", "doc_id"])


def _alike_pairs(threshold: int):
    """Keeps the pairs (doc_id, hub) whose signatures agree well enough for a link."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, other = (np.frombuffer(b"".join(column_values(batch, name)), np.uint32).reshape(-1, HASHES)
                              for name in ("minima", "hub_minima"))
                alike = (own == other).mean(axis=1) >= threshold / 100 - SIGNATURE_MARGIN
                yield batch.select(["doc_id", "hub"]).filter(pa.array(alike))

    return pairs


def _sets_of(docs: DataFrame, ids: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``, and of a few others."""
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield doc_id.as_py(), shingle_set(text.as_py(), words_each).view(np.int64)

    possible = possible_members(docs.select("doc_id", whole_text().alias("text")), ids).filter("possible").drop("possible")
    return possible.mapInArrow(lambda batches: record_batches(rows(batches), schema, 512), "doc_id long, shingles array<long>")


def _numbers(count: str) -> Column:
    """A row for each number from 0 up to, not including, ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _left_apart(buckets: DataFrame, components: DataFrame, sizes: DataFrame) -> DataFrame:
    """Documents to compare again: (family, block, doc_id, component, asks).

    A bucket of three or more whose members are not all connected names a family, its most
    common component.  Members outside it ask, in blocks; all members answer, in blocks.
    ``sizes`` (doc_id, n_shingles) keeps the blocks of long documents small.
    """
    labelled = (buckets.join(components, F.col("doc_id") == F.col("node"), "left")
                .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    open_buckets = (labelled.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"),
                                                   F.max("component").alias("high"), F.mode("component", True).alias("family"))
                    .filter("size > 2 and low != high").select("bucket", "family"))
    members = staged(labelled.join(open_buckets, "bucket").select("family", "doc_id", "component").distinct()
                     .join(sizes, "doc_id"), "apart")
    asks = F.col("component") != F.col("family")
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count_if(asks) / QUERY_BLOCK, F.sum(F.when(asks, F.col("n_shingles"))) / BLOCK_SHINGLES)).alias("ask_blocks"),
        F.ceil(F.greatest(F.count(F.lit(1)) / TARGET_BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("answer_blocks"))
    members = members.join(blocks, "family")
    place = F.xxhash64("doc_id")
    asking = members.filter(asks).select(
        "*", F.lit(True).alias("asks"), F.pmod(place, "ask_blocks").alias("row"),
        _numbers("answer_blocks").alias("col"))
    answering = members.select(
        "*", F.lit(False).alias("asks"), _numbers("ask_blocks").alias("row"),
        F.pmod(place, "answer_blocks").alias("col"))
    return asking.unionByName(answering).select("family", "row", "col", "doc_id", "component", "asks")


def _compare_block(threshold: int):
    def links(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids, components = block["doc_id"].to_numpy(), block["component"].to_numpy().copy()
        minima = np.stack([np.frombuffer(m, np.uint32) for m in block["minima"].to_pylist()])
        sets: dict[int, np.ndarray] = {}
        members = block["shingles"]
        found = []
        answers = np.flatnonzero(~asks)
        for i in np.flatnonzero(asks):
            alike = (minima[answers] == minima[i]).mean(axis=1) >= threshold / 100 - SIGNATURE_MARGIN
            for j in answers[alike & (components[answers] != components[i])].tolist():
                a, b = (sets.setdefault(k, members[k].values.to_numpy()) for k in (int(i), j))
                if min(len(a), len(b)) * 100 < threshold * max(len(a), len(b)):
                    continue
                common = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * common >= threshold * (len(a) + len(b) - common):
                    found.append((ids[i], ids[j]))
                    components[components == components[j]] = components[i]
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    return links


def near_duplicates(docs: DataFrame, words_each: int = 5, threshold: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of near duplicates.

    Two documents are linked when their sets of distinct ``words_each``-word shingles have a
    Jaccard similarity of at least ``threshold`` percent.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (that document itself).

    Texts without words, NULL texts among them, have no shingles and no links.  Each row is
    judged on its own text, also where rows share a doc_id.  A row without doc_id has the
    component of its text's equals, if any, and is kept only if there are none.  Other columns of ``docs`` are ignored.
    """
    signed = staged(docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        _signatures(words_each), "doc_id long, n_shingles long, digest binary, minima binary"), "signatures")
    classes = staged(signed.filter("digest is not null and doc_id is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("class_id"), F.min_by("minima", "doc_id").alias("minima"),
                          F.min("n_shingles").alias("n_shingles")), "classes")
    minima = classes.select(F.col("class_id").alias("doc_id"), "minima")

    banded = minima.mapInArrow(_bands, "bucket long, doc_id long")
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = staged(banded.join(hubs.select("bucket", "hub"), "bucket"), "buckets")

    involved = staged(buckets.select("doc_id").distinct().join(minima.dropDuplicates(["doc_id"]), "doc_id"), "involved")
    pairs = (buckets.filter("doc_id != hub").select("doc_id", "hub").distinct().join(involved, "doc_id")
             .join(involved.select(F.col("doc_id").alias("hub"), F.col("minima").alias("hub_minima")), "hub")
             .mapInArrow(_alike_pairs(threshold), "doc_id long, hub long"))
    sets = staged(_sets_of(docs, involved.select("doc_id"), words_each).dropDuplicates(["doc_id"]).join(involved, "doc_id"), "shingle-sets")
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    linked = staged(
        pairs.join(sets.select("doc_id", "shingles"), "doc_id")
        .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .filter(100 * common >= threshold * (F.size("shingles") + F.size("hub_shingles") - common))
        .select(F.col("doc_id").alias("u"), F.col("hub").alias("v")), "links")

    sizes = classes.groupBy(F.col("class_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
    apart = _left_apart(buckets, star_components(linked), sizes)
    late = apart.join(sets, "doc_id").groupBy("family", "row", "col").applyInArrow(_compare_block(threshold), "u long, v long")
    components = star_components(linked.unionByName(late))
    by_class = (classes.join(components, F.col("class_id") == F.col("node"), "left")
                .select("digest", F.coalesce("component", "class_id").alias("component_id")))
    return (signed.join(by_class, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
