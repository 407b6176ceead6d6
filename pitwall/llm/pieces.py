"""SentencePiece encoding that knows where every piece came from.

The text is normalised first, replacing at each place the longest prefix found in the
model's compiled character map, and the source byte of every normalised byte is kept.  The
pieces of the normalised text are then projected back onto byte spans of the original.

Pieces never reach across a word boundary, so each distinct word is encoded once by the
library and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.shared import column_values, record_batches

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes, then its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[start:]``."""
        found, node = None, _child_base(self.units[0])
        for place in range(start, len(text)):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= _child_base(unit)
            if unit >> 8 & 1:  # a key ends here; its value is an offset into the replacements
                found = place + 1 - start, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.replacements[at:self.replacements.index(b"\0", at)]


def _child_base(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


def normalised(text: bytes, characters: CharacterMap | None) -> tuple[bytes, np.ndarray]:
    """The text after the character map, and the source byte of each of its bytes."""
    if characters is None:
        return text, np.arange(len(text))
    out, source, place = bytearray(), [], 0
    while place < len(text):
        hit = characters.longest(text, place)
        if hit is None:
            first = text[place]
            length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            hit = length, text[place:place + length]
        out += hit[1]
        source += [place] * len(hit[1])
        place += hit[0]
    return bytes(out), np.array(source, np.int64)


class PieceEncoder:
    """Encodes and decodes whole texts like the library, and gives each piece's byte span."""

    WORD_LIMIT = 400_000

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        spec = model.normalizer_spec
        if spec.remove_extra_whitespaces or not (spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError("only models that keep white space and mark word starts are supported")
        if any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces):
            raise ValueError("a piece of this model reaches across words")
        self.characters = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.lengths = np.array([1 if piece.type == piece.BYTE else len(piece.piece.encode()) for piece in model.pieces])
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if len(self.words) >= self.WORD_LIMIT:
            self.words.clear()
        # The library puts one mark in front by itself.
        ids = [self.library.piece_to_id(SPACE)] if word == SPACE else self.library.encode(word[1:].replace(SPACE, " "))
        packed = self.words[word] = np.array(ids, np.int32).tobytes()
        return packed

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end of each piece in the UTF-8 bytes of ``text``."""
        raw = text.encode()
        if not raw:
            return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        plain, source = normalised(raw, self.characters)
        marked = SPACE + plain.decode().replace(" ", SPACE)
        known = self.words.get
        ids = np.frombuffer(b"".join([known(word) or self._word(word) for word in WORDS.findall(marked)]), np.int32)
        # Every space has become a mark of three bytes, and there is one more in front.
        widths = np.where(np.frombuffer(plain, np.uint8) == 32, 3, 1)
        places = np.concatenate([np.zeros(3, np.int64), np.repeat(source, widths), [len(raw)]])
        ends = np.cumsum(self.lengths[ids])
        return ids, places[ends - self.lengths[ids]], places[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its ids and spans.

    Returns doc_id, ids and the arrays starts and ends of byte offsets.  NULL and empty texts
    have no pieces, repeated rows are encoded alike, other columns of ``docs`` are ignored.
    ``model_file`` must be readable on every executor.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.list_(pa.int64())) for name in ("ids", "starts", "ends"))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                yield doc_id, *encoder.encode(text or "")

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: record_batches(rows(batches), schema, 256), "doc_id long, ids array<long>, starts array<long>, ends array<long>")


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Digests of the encoding and decoding of every text, without the ids themselves.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256 and
    spans_crc32 (of the pieces' end offsets).  Odd rows are treated as by
    :func:`encoded_documents`.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string()), ("spans_crc32", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                ids, _, ends = encoder.encode(text or "")
                yield (doc_id, len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                       hashlib.sha256(encoder.decode(ids).encode()).hexdigest(), zlib.crc32(ends.astype("<i8").tobytes()))

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: record_batches(rows(batches), schema),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_crc32 long")


def default_folder() -> str:
    """Where tokenizer files lie, unless a path is given."""
    return os.environ["TOKENIZER_DIR"]
