"""Token counts without token ids.

A tokenizer never merges across pre-tokens (a word with the blank before it), so a text has
as many tokens as its pre-tokens have.  Each distinct pre-token of the corpus is tokenized
once.  The counts are joined to the pre-token frequencies of every document: those of the
commonest pre-tokens, a bounded number, as a broadcast table where the text is read, and
those of the rest through a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import byte_ranks, column_values, record_batches, staged

#: Unicode white space, spelled out since regular expression libraries differ in it.
BLANK = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: Characters that all libraries class alike as letters, digits or others.
LATIN = re.compile("[\t-\r -~\xa1-\xac\xae-\u024f]*")
#: How byte-level tokenizers split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteCounter:
    """Counts tokens as a byte-level tokenizer finds them.

    Latin pre-tokens go through ``tiktoken``, which merges the same vocabulary several times
    as fast; all others, and texts with special strings, go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        if type(self.library.pre_tokenizer).__name__ != "ByteLevel" or self.library.normalizer is not None:
            raise ValueError("only byte-level tokenizers without normalisation are supported")
        #: What the tokenizer looks for before it splits a text.
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.merger = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={},
                                        mergeable_ranks=byte_ranks(self.library.get_vocab(with_added_tokens=False), self.special))
        probe = "It's 12 naïve,  well-known words.\n"
        if self.merger.encode_ordinary(probe) != self.library.encode(probe, add_special_tokens=False).ids:
            raise ValueError("this tokenizer splits texts in another way")

    def whole(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def pre_tokens(self, found: list[str]) -> list[int]:
        others = iter(self.whole([each for each in found if not LATIN.fullmatch(each)]))
        merge = self.merger.encode_ordinary
        return [len(merge(each)) if LATIN.fullmatch(each) else next(others) for each in found]


@lru_cache(maxsize=2)
def byte_counter(tokenizer_file: str) -> ByteCounter:
    return ByteCounter(tokenizer_file)


def pre_token_frequencies(docs: DataFrame, held: int = 500_000) -> DataFrame:
    """(pre_token, n) over all texts, counted per task first, in at most ``held`` entries."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in column_values(batch, "text"):
                counts.update(PRE_TOKEN.findall(text))
                if len(counts) > held:
                    yield from sorted(counts.items())
                    counts.clear()
        yield from sorted(counts.items())  # neighbours begin alike and compress well

    schema = pa.schema([("pre_token", pa.string()), ("n", pa.int64())])
    return (docs.filter("text is not null").select("text")
            .mapInArrow(lambda batches: record_batches(counted(batches), schema, 10_000), "pre_token string, n long")
            .groupBy("pre_token").agg(F.sum("n").alias("n")))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, common: int = 600_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_bytes, n_tokens and over_limit.

    Counts equal those of the tokenizer itself on the whole text, without added special
    tokens.  NULL and empty texts have none, repeated rows are counted alike, and other
    columns are ignored.  At most ``common`` pre-tokens are broadcast.
    """
    schema = pa.schema([("pre_token", pa.string()), ("n", pa.int64()), ("pieces", pa.int64())])

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = byte_counter(tokenizer_file)
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(counter.pre_tokens(column_values(batch, "pre_token")), pa.int64())],
                                  schema=schema)

    vocabulary = staged(pre_token_frequencies(docs).mapInArrow(tokenized, "pre_token string, n long, pieces long"), "vocabulary")
    spread = F.floor(F.log2("n"))
    room, least = common, 64
    for size, words in sorted(vocabulary.groupBy(spread.alias("size")).count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = size
    head = vocabulary.filter(spread >= least).select("pre_token", "pieces").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(*(column.to_pylist() for column in head.columns))))

    summed = staged(docs.select("doc_id", "text").mapInArrow(
        _common_pieces(tokenizer_file, shared),
        "doc_id long, n_bytes long, pieces long, rare array<string>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "common-pieces")
    rare = (summed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("found"))
            .select("row", F.col("found.rare").alias("pre_token"), F.col("found.times").alias("times"))
            .join(vocabulary.filter(spread < least).select("pre_token", F.col("pieces").alias("each")), "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("each")).alias("more")))
    total = F.col("pieces") + F.coalesce("more", F.lit(0))
    return (summed.select("row", "doc_id", "n_bytes", "pieces").join(rare, "row", "left")
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))


def _common_pieces(tokenizer_file: str, shared):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("pieces", pa.int64()),
                        ("rare", pa.list_(pa.string())), ("times", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counter, known = byte_counter(tokenizer_file), shared.value
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                text = text or ""
                n_bytes = len(text.encode())
                if any(s in text for s in counter.special):  # such strings change how the text around them is split
                    yield doc_id, n_bytes, counter.whole([text])[0], [], []
                    continue
                frequencies = Counter(PRE_TOKEN.findall(text))
                rare = [pre_token for pre_token in frequencies if pre_token not in known]
                times = [frequencies.pop(pre_token) for pre_token in rare]
                pieces = sum(map(mul, map(known.__getitem__, frequencies), frequencies.values()))
                yield doc_id, n_bytes, pieces, rare, times

    return lambda batches: record_batches(rows(batches), schema)
