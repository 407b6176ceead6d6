"""Conversations as token sequences for training, with a mask of the tokens to learn.

A turn reads ``<turn>role<says>text</turn>``.  The three control strings are reserved ids
above the vocabulary.  Roles and texts are encoded on their own and the reserved ids put
between them, so no text can produce one, and no token reaches across a boundary.

Sequences also survive as plain text: control strings inside a role or text are escaped by a
backslash, and backslashes before them are doubled, as are those at the end.  So a control
string after an even number of backslashes is always a real one.

Turns are encoded where they are read.  Those of one conversation then stream through one
task in order, which only joins them; rows end at a bounded length, so a conversation of any
size fits in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import column_values, record_batches
from pitwall.llm.token_counts import SPLIT

TURN, SAYS, END = CONTROLS = ("<turn>", "<says>", "</turn>")
_ANY = "|".join(CONTROLS)
#: A control string or the end of the text, with all backslashes before it.
BEFORE = re.compile(rf"(?<!\\)(\\*+)({_ANY}|\Z)")
#: A control string that is not escaped.
REAL = re.compile(rf"(?<!\\)(?:\\\\)*+({_ANY})")
#: Characters encoded at once; longer runs of blanks exhaust the encoder's stack.
STRETCH = 100_000


def escaped(text: str) -> str:
    return BEFORE.sub(lambda found: 2 * found[1] + ("\\" if found[2] else "") + found[2], text)


def unescaped(text: str) -> str:
    return BEFORE.sub(lambda found: found[1][: len(found[1]) // 2] + found[2], text)


def turns_in(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted text."""
    parts, start = [], 0
    for found in REAL.finditer(formatted):
        parts.append(unescaped(formatted[start : found.start(1)]))
        start = found.end()
    return list(zip(parts[1::3], parts[2::3]))


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """A byte-level tokenizer from its file of ranks, with the control strings as the ids above them."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    reserved = {control: max(ranks.values()) + 1 + i for i, control in enumerate(CONTROLS)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=reserved)


def encoded(text: str, ranks_file: str) -> list[int]:
    """Ids of the escaped text.  They decode to it exactly; none is reserved."""
    text, encode = escaped(text), encoding(ranks_file).encode_ordinary
    return [each for i in range(0, len(text), STRETCH) for each in encode(text[i : i + STRETCH])]


def _encoded_turns(conversations: DataFrame, ranks_file: str, learned: tuple[str, ...]) -> DataFrame:
    """conv_id, turn and role of every row, its ids, and where in them the text to learn starts and ends."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, says, end = (encoding(ranks_file).encode_single_token(control) for control in CONTROLS)
        role_ids = lru_cache(1000)(lambda role: encoded(role, ranks_file))
        for batch in batches:
            ids, starts, ends = [], [], []
            for role, text in zip(column_values(batch, "role"), column_values(batch, "text")):
                head = [turn, *role_ids(role), says]
                ids.append([*head, *encoded(text, ranks_file), end])
                starts.append(len(head))
                ends.append(len(ids[-1]) - 1 if role in learned else len(head))
            yield pa.record_batch([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.int32()),
                                   pa.array(ends, pa.int32())], names=["conv_id", "turn", "role", "ids", "start", "end"])

    filled = conversations.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    kind = {name: filled.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return filled.mapInArrow(
        rows, f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, ids array<int>, start int, end int")


def formatted(conversations: DataFrame, ranks_file: str, learned: tuple[str, ...] = ("assistant",),
              longest: int = 65_536) -> DataFrame:
    """Token sequences of ``conversations`` (conv_id, turn, role, text), each in order of its turns.

    Returns conv_id; piece, counted from 0; ids; and loss, true for the tokens of texts whose
    role is in ``learned``.  A conversation of more than ``longest`` tokens goes on in further
    pieces, each of whole turns; only a single turn may be longer.  The pieces of a
    conversation come one after the other.

    NULL roles and texts are empty.  NULL turns come last, and turns with one number are
    ordered by role and token ids; repeated rows stay.  Rows without a conv_id form one
    conversation.  No rows give none, and other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])

    def joined(turns: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of turns in a row, and their mask: the running sum of starts and ends of learned texts."""
        places = np.cumsum([0, *(len(ids) for _, ids, _, _ in turns)])
        steps = np.zeros(places[-1] + 1, int)
        np.add.at(steps, places[:-1] + [start for *_, start, _ in turns], 1)
        np.add.at(steps, places[:-1] + [end for *_, end in turns], -1)
        return np.concatenate([ids for _, ids, _, _ in turns]), np.cumsum(steps[:-1]) > 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = (value.values.to_numpy() for value in batch.column(1))
            yield from zip(column_values(batch, "conv_id"), ids, column_values(batch, "start"), column_values(batch, "end"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(read(batches), itemgetter(0)):
            piece, size, held = 0, 0, []
            for turn in turns:
                if held and size + len(turn[1]) > longest:
                    yield conv_id, piece, *joined(held)
                    piece, size, held = piece + 1, 0, []
                size += len(turn[1])
                held.append(turn)
            yield conv_id, piece, *joined(held)

    turns = _encoded_turns(conversations, ranks_file, learned)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "ids")
            .select("conv_id", "ids", "start", "end")
            .mapInArrow(lambda batches: record_batches(pieces(batches), schema, 64), "conv_id long, piece int, ids array<int>, loss array<boolean>"))


def read_back(sequences: DataFrame, ranks_file: str) -> DataFrame:
    """What :func:`formatted` sequences say, one row per conversation.

    Returns conv_id; n_turns; turns_sha256 over role, line end, text, line end of every turn;
    loss_chars and loss_sha256 of all text under the mask; and formatted_chars, with control
    strings and escapes.  ``sequences`` must come as :func:`formatted` returns them.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation = 0
        for batch in batches:
            conv_ids, pieces, ids, masks = batch.columns
            for i, piece in enumerate(pieces.to_pylist()):
                conversation += piece == 0
                yield conversation, conv_ids[i].as_py(), ids[i].values.to_numpy(), masks[i].values.to_numpy(zero_copy_only=False)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        decode = encoding(ranks_file).decode
        for _, pieces in groupby(read(batches), itemgetter(0)):
            n_turns, loss_chars, chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, conv_id, ids, mask in pieces:
                text = decode(ids.tolist())
                chars += len(text)
                for turn in turns_in(text):
                    n_turns += 1
                    turns.update("".join(f"{part}\n" for part in turn).encode())
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                for start, end in zip(edges[::2], edges[1::2]):
                    learned = unescaped(decode(ids[start:end].tolist()))
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return sequences.mapInArrow(
        lambda batches: record_batches(rows(batches), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
