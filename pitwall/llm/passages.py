"""Removal of passages that an earlier document already has.

A window is a run of 13 words.  A word goes when some window that covers it also occurs in a
document with a smaller doc_id.

Sending every window on its own would move the text 13 times.  Instead each window has a
minimiser, the smallest hash among its three-word runs.  Consecutive windows mostly share
it, so they travel together as one packed string to the bucket that the minimiser names.
Equal windows meet in the same bucket, where sorting tells exactly which are equal.  Most
strings are alone with their minimiser there, so only the others need sorting.
A string that is repeated within a task is sent once, and the places where it occurs follow
it as a compact stream, so a very common passage needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.near import word_hashes
from pitwall.llm.shared import column_values, possible_members, record_batches, staged, whole_text

WINDOW, SEED = 13, 3
#: Windows that can share one minimiser.
SHARED = WINDOW - SEED + 1
NEVER = np.iinfo(np.int64).max
STRINGS_HELD = 200_000
#: bucket; 0 for strings and 1 for places; which strings the places refer to; the columns.
PACKED = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("pack", pa.int64()), ("data", pa.binary()),
                    ("numbers", pa.binary())])


def packed_runs(words: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(minimiser, first word, last word + 1) of each run of windows that share a minimiser."""
    if len(words) < WINDOW:
        return
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    seeds = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + hashes[2:]
    seeds ^= seeds >> np.uint64(32)
    places = np.lib.stride_tricks.sliding_window_view(seeds, SHARED).argmin(axis=1) + np.arange(len(words) - WINDOW + 1)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    ends = np.concatenate([starts[1:], [len(places)]]) + WINDOW - 1
    yield from zip(seeds[places[starts]].tolist(), starts.tolist(), ends.tolist())


class Packer:
    """Gathers packed strings by bucket, each distinct one once, with the places it occurs at."""

    def __init__(self, buckets: int):
        self.buckets, self.packs, self.held = buckets, 0, 0
        #: For each bucket its strings, and for each string its number and its minimiser.
        self.strings: dict[int, dict[bytes, tuple[int, int]]] = {}
        self.places: dict[int, list[int]] = {}

    def add(self, doc_id: int, body: int, text: bytes) -> None:
        words = text.split()
        joined = b" ".join(words)
        offsets = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
        for minimiser, start, end in packed_runs(words):
            bucket = minimiser % self.buckets
            known = self.strings.setdefault(bucket, {})
            string = joined[offsets[start]:offsets[end] - 1]
            number, _ = known.setdefault(string, (len(known), minimiser // self.buckets))
            self.places.setdefault(bucket, []).extend((number, doc_id, body, start))
            self.held += 1

    def rows(self, task: int) -> Iterator[tuple]:
        press = zstandard.ZstdCompressor(level=3).compress
        for bucket, known in self.strings.items():
            places = np.array(self.places[bucket], np.int64).reshape(-1, 4)
            first = np.full(len(known), NEVER)
            np.minimum.at(first, places[:, 0], places[:, 1])
            # Four bytes of a minimiser rule out nearly all other strings, also in a bucket of millions.
            marks = np.fromiter((minimiser & 0xFFFFFFFF for _, minimiser in known.values()), np.uint32, len(known))
            pack = task << 24 | self.packs
            yield bucket, 0, pack, press(b"\n".join(known)), press(first.tobytes() + marks.tobytes())
            # Neighbouring places are alike: differences, column by column, press well.
            yield bucket, 1, pack, b"", press(np.diff(places, axis=0, prepend=0).T.tobytes())
        self.packs += 1
        self.strings, self.places, self.held = {}, {}, 0


def _packs(buckets: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer, task = Packer(buckets), None
        for batch in batches:
            columns = (column_values(batch, name) for name in ("doc_id", "body", "text", "task"))
            for doc_id, body, text, task in zip(*columns):
                packer.add(doc_id, body, text)
                if packer.held >= STRINGS_HELD:
                    yield from packer.rows(task)
        if task is not None:
            yield from packer.rows(task)

    return lambda batches: record_batches(rows(batches), PACKED, 64)


def earliest_documents(strings: list[bytes], first: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each window of each string, the smallest doc_id that has the same window.

    ``first`` is the smallest doc_id of each string; strings with a window in common have
    equal ``marks``.  The result has a row for each string and a column for each of its
    windows; what is left over holds ``NEVER``.
    """
    windows = np.fromiter((string.count(b" ") for string in strings), np.int64, len(strings)) + 2 - WINDOW
    table = np.where(np.arange(SHARED) < windows[:, None], first[:, None], NEVER)
    shared = _not_alone(marks)
    names: dict[bytes, int] = {}
    words = [names.setdefault(word, len(names)) for i in shared.tolist() for word in strings[i].split(b" ")]
    lengths = windows[shared] + WINDOW - 1
    owners = np.repeat(np.arange(len(shared)), lengths)
    column = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.flatnonzero(column <= lengths[owners] - WINDOW)
    ids = np.array(words, np.int32)
    alike = _maybe_repeated(ids, starts)
    owners, column = shared[owners[starts[alike]]], column[starts[alike]]
    # Hashes only rule windows out.  Sorting the words themselves tells which are equal.
    rows = np.ascontiguousarray(ids[starts[alike][:, None] + np.arange(WINDOW)]).view(f"V{4 * WINDOW}").ravel()
    name = np.unique(rows, return_inverse=True)[1]
    least = np.full(len(rows), NEVER)
    np.minimum.at(least, name, first[owners])
    table[owners, column] = least[name]
    return table


def _maybe_repeated(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the windows at ``starts`` have a hash that another one has too."""
    scattered = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    scattered ^= scattered >> np.uint64(29)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + scattered[starts + i]
    return _not_alone(hashes)


def _not_alone(values: np.ndarray) -> np.ndarray:
    """Places of the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return np.flatnonzero(twice[place] == values)


def _repeated_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads buckets in order, strings before places; returns the places whose windows repeat."""
    expand = zstandard.ZstdDecompressor().decompress
    bucket, strings, first, marks, offsets, table = None, [], [], [], {}, None
    for batch in batches:
        found = []
        for at, kind, pack, data, numbers in zip(*(column_values(batch, name) for name in PACKED.names)):
            if at != bucket:
                bucket, strings, first, marks, offsets, table = at, [], [], [], {}, None
            if kind == 0:
                offsets[pack] = len(strings)
                strings += expand(data).split(b"\n")
                about, size = expand(numbers), len(strings) - offsets[pack]
                first.append(np.frombuffer(about, np.int64, size))
                marks.append(np.frombuffer(about, np.uint32, size, offset=8 * size))
                continue
            if table is None:
                table = earliest_documents(strings, np.concatenate(first), np.concatenate(marks))
                strings = []
            string, doc_id, body, start = np.cumsum(np.frombuffer(expand(numbers), np.int64).reshape(4, -1), axis=1)
            again = table[string + offsets[pack]] < doc_id[:, None]
            rows = np.flatnonzero(again.any(axis=1))
            found.append((doc_id[rows], body[rows], start[rows], again[rows] @ (1 << np.arange(SHARED))))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*found)],
                                  names=["doc_id", "body", "start", "windows"])


def kept_words(text: bytes, runs: list[dict]) -> tuple[int, int, bytes]:
    """Words, words removed, and the rest of the text; ``runs`` are its repeated windows."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        for window in range(SHARED):
            if run["windows"] >> window & 1:
                gone[run["start"] + window] += 1
                gone[run["start"] + window + WINDOW] -= 1
    stays = np.cumsum(gone[:-1]) == 0
    left = [words[i] for i in np.flatnonzero(stays).tolist()] if runs else words
    return len(words), len(words) - len(left), b" ".join(left)


def without_repeated_passages(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) without the passages of earlier documents.

    Returns doc_id, n_words, n_removed and kept_text, the words left, joined by one space.
    Windows are judged on the given texts.  NULL and empty texts have no words.  Equal rows
    are one document and keep what no smaller doc_id has.  Rows without a doc_id stay whole
    and remove nothing from others.  Other columns of ``docs`` are ignored.

    One bucket at a time is sorted in memory.  ``buckets`` should grow with the corpus; by
    default there are 16 for each shuffle partition.
    """
    spark = docs.sparkSession
    buckets = buckets or 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = whole_text()
    bodies = docs.select("doc_id", F.xxhash64(text).alias("body"), text.alias("text"))
    packs = (bodies.filter("doc_id is not null").withColumn("task", F.spark_partition_id().cast("long"))
             .mapInArrow(_packs(buckets), "bucket int, kind int, pack long, data binary, numbers binary"))
    repeated = staged(packs.repartition("bucket").sortWithinPartitions("bucket", "kind")
                .mapInArrow(_repeated_places, "doc_id long, body long, start long, windows long")
                .groupBy("doc_id", "body").agg(F.collect_list(F.struct("start", "windows")).alias("runs")), "repeated-windows")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text, runs in zip(*(column_values(batch, name) for name in ("doc_id", "text", "runs"))):
                n_words, n_removed, left = kept_words(text, runs or [])
                yield doc_id, n_words, n_removed, left.decode()

    # Most texts repeat nothing and are finished where they are read.
    told = possible_members(bodies, repeated.select("doc_id"))
    changed = told.filter("possible").join(repeated, ["doc_id", "body"], "left").select("doc_id", "text", "runs")
    whole = told.filter("not possible").select("doc_id", "text", F.lit(None).cast(repeated.schema["runs"].dataType).alias("runs"))
    return (whole.unionByName(changed).mapInArrow(lambda batches: record_batches(rows(batches), schema, 1024),
                        "doc_id long, n_words long, n_removed long, kept_text string"))


def passage_digests(kept: DataFrame) -> DataFrame:
    """The result of :func:`without_repeated_passages` with the text as a SHA-256 digest."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
