"""Best-fit packing of tokenized documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
lengths, what attention within documents costs).  A piece goes to the open sequence whose
remaining capacities suit it best, by weighted dot product or by the norm of what is left,
among those where it fits in every respect.

Pieces of equal length are interchangeable.  So the plan is made on the number of pieces of
each length, at most one count per length however large the corpus, and says how many
sequences have which contents.  Each piece then finds its place by its rank among the
pieces of its length, and ranks come from counts per partition, never from a global sort.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import byte_ranks, column_values, record_batches, staged


class Capacity(NamedTuple):
    """Limits of one sequence.  By default only tokens bind."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


#: Words of printable Latin characters, which need no normalisation but lower-casing.
LATIN = re.compile("[!-~\xa1-\xac\xae-\u012f\u0131-\u024f]+")
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[^\\W\\d_\xb2\xb3\xb9\xbc-\xbe]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                         "|(?:[^\\w\\s]|_)+")


class WordEncoder:
    """Token ids of whole texts for tokenizers that drop white space and mark the ends of words.

    Each distinct word is encoded once.  Latin words, nearly all of most corpora, go through
    ``tiktoken``, which merges the same vocabulary about ten times as fast; a line end
    stands for the mark at the end of a word.  All others go through the tokenizer itself.
    """

    WORD_LIMIT = 500_000

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        ranks = byte_ranks(self.library.get_vocab(with_added_tokens=False), self.special, word_end="</w>")
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.ends_part = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_part[[rank for piece, rank in ranks.items() if piece.endswith(b"\n")]] = True
        self.words: dict[bytes, bytes] = {}
        probe = "It's 12 naïve, well-known words."
        if self.encode(probe) != self._ids([probe])[0]:
            raise ValueError("this tokenizer does not treat words apart or splits them in another way")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        latin, others, parts = [], [], []
        for word in words:
            text = word.decode()
            if LATIN.fullmatch(text):
                latin.append(word)
                parts.append(LATIN_PARTS.findall(text.lower()))
            else:
                others.append(word)
        self.words.update(zip(others, self._ids([word.decode() for word in others])))
        if latin:
            ids = np.array(self.merger.encode_ordinary("\n".join(chain.from_iterable(parts)) + "\n"), "<u4")
            part_ends = 4 * np.flatnonzero(self.ends_part[ids]) + 4
            ends = part_ends[np.cumsum(list(map(len, parts))) - 1].tolist()
            packed_ids = ids.tobytes()
            self.words.update(zip(latin, [packed_ids[start:end] for start, end in zip([0, *ends], ends)]))

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if any(s in text for s in self.special):
            return self._ids([text])[0]
        words = text.encode().split()
        missing = [word for word in set(words) if word not in self.words]
        if len(self.words) + len(missing) > self.WORD_LIMIT:
            self.words.clear()
            missing = list(set(words))
        self._learn(missing)
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int, with_ids: bool, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                ids = encoder.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start:start + 4 * length]
                    yield (doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: record_batches(rows(batches), pa.schema(fields)),
        "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(lengths: dict[int, int], capacity: Capacity = Capacity(), weights: tuple[float, ...] = (1.0, 0.05, 0.05),
             score: str = "norm") -> Counter[tuple[int, ...]]:
    """How many sequences hold which pieces, longest pieces first.

    ``lengths`` counts the pieces of each length.  ``score`` is ``norm``, which leaves the
    least weighted capacity unused, or ``dot``, which matches a piece with the sequence whose
    remaining capacities are most like its needs.  Sequences in the same state are handled
    together, so the work depends on the number of different contents, not of pieces.
    """
    open_now: dict[tuple[int, int, int], Counter[tuple[int, ...]]] = {}
    scale = np.array(weights) / np.array(capacity, float) ** 2
    for length in sorted(lengths, reverse=True):
        left, need = lengths[length], np.array((length, 1, length * length))
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        states = np.array(list(open_now), np.int64).reshape(-1, 3)
        fits = states[(states >= need).all(axis=1)]
        value = ((fits - need) ** 2 @ scale) if score == "norm" else -(fits @ (need * scale))
        queue = [(v, tuple(state)) for v, state in zip(value.tolist(), fits.tolist())]
        heapq.heapify(queue)
        while left:
            if not queue:
                queue = [(0.0, tuple(capacity))]
                open_now.setdefault(tuple(capacity), Counter())
            _, state = heapq.heappop(queue)
            new = state == tuple(capacity)
            # A new sequence takes as many pieces of this length as fit before the next one opens.
            each = max(1, min(s // n for s, n in zip(state, need.tolist())))
            holders = Counter({(): -(-left // each)}) if new else open_now.pop(state)
            for contents, number in holders.items():
                full = min(number, left // each)
                _put(open_now, state, need, contents, length, each, full)
                left -= full * each
                rest = number - full
                if rest and left:
                    _put(open_now, state, need, contents, length, left, 1)
                    left, rest = 0, rest - 1
                if rest and not new:
                    _put(open_now, state, need, contents, length, 0, rest)
            if new:
                open_now.pop(tuple(capacity), None)
    return sum(open_now.values(), Counter())


def _put(open_now: dict, state: tuple, need: np.ndarray, contents: tuple, length: int, pieces: int, number: int) -> None:
    if number:
        after = tuple((np.array(state) - pieces * need).tolist())
        open_now.setdefault(after, Counter())[contents + (length,) * pieces] += number


def places(plan: Counter[tuple[int, ...]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset): where its pieces go, by rank."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for contents, number in plan.items():
        offset = 0
        for length in contents:
            found.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += number
            offset += length
        sequence += number
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def packed(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(), with_ids: bool = False) -> DataFrame:
    """Every piece of every document of ``docs`` (doc_id, text) with its place in a sequence.

    A document is its token ids and an end token with id 0; only longer ones than a sequence
    are cut.  Returns doc_id, piece, start, length, ids_crc32, [ids,] sequence_id and offset.
    Sequences are filled without gaps from 0.  NULL and empty texts are a single end token,
    repeated rows are packed each for itself, other columns of ``docs`` are ignored.
    """
    pieces = staged(
        tokenized_pieces(docs, tokenizer_file, capacity.tokens, with_ids)
        .withColumn("task", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    plan = best_fit({length: n for length, n in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(places(plan))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Pieces of one task and length are few enough to number together.
    inside = F.row_number().over(Window.partitionBy("task", "length").orderBy("row")) - 1
    ranked = (pieces.select("row", "task", "length", inside.alias("inside")).join(offsets, ["task", "length"])
              .select("row", "length", (F.col("before") + F.col("inside")).alias("rank")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, length, rank = (column.to_numpy() for column in batch.columns)
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for each in np.unique(length):
                at = np.flatnonzero(length == each)
                table = shared.value[int(each)]
                slot = table[np.searchsorted(table[:, 0], rank[at], "right") - 1]
                sequence[at], offset[at] = slot[:, 1] + rank[at] - slot[:, 0], slot[:, 2]
            yield pa.record_batch([pa.array(row), pa.array(sequence), pa.array(offset)], names=["row", "sequence_id", "offset"])

    found = ranked.mapInArrow(placed, "row long, sequence_id long, offset long")
    return pieces.join(found, "row").drop("row", "task")
