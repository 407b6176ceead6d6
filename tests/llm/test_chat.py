"""Chat formatting against a plain reading of the same turns.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from pitwall.llm.chat import CONTROLS, encoding, escaped, formatted, read_back, turns_in, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, ids string, piece string, loss string"
# Strings with a meaning for the template, for escapes and for tokenizers.
BITS = [*CONTROLS, "\\", "\\\\", "<", "</turn", ">", " ", "\n", "word", "É", "日本", "😀", "<|endoftext|>", "assistant"]


def ranks() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(8)
    texts = lambda: "".join(draw.choices(BITS, k=draw.randint(0, 9)))
    rows = [(conv_id, turn, draw.choice(["user", "assistant", "system", texts()]), texts())
            for conv_id in range(60) for turn in range(draw.randint(1, 6))]
    rows += [(70, turn, "assistant", "many turns ") for turn in range(3000)]
    rows += [(71, 0, None, None), (71, 1, "assistant", None), (71, None, "assistant", "last"), (None, 5, "assistant", "no id"),
             (72, 0, "assistant", "said twice"), (72, 0, "assistant", "said twice"), (73, 0, "assistant", "\n" * 1_000_000 + "\\")]
    return rows


def test_escapes_are_reversible_and_leave_no_control_string():
    draw = random.Random(1)
    for _ in range(3000):
        said = [("".join(draw.choices(BITS, k=draw.randint(0, 6))), "".join(draw.choices(BITS, k=draw.randint(0, 6)))) for _ in range(3)]
        assert all(unescaped(escaped(part)) == part for turn in said for part in turn)
        turn, says, end = CONTROLS
        assert turns_in("".join(f"{turn}{escaped(role)}{says}{escaped(text)}{end}" for role, text in said)) == said
    assert escaped("\\" * 1_000_000 + "x") == "\\" * 1_000_000 + "x"


def test_sequences_hold_every_turn_once_and_learn_assistant_texts(spark, turns):
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in turns], SCHEMA).repartition(7)
    sequences = formatted(table, ranks(), longest=500)
    got = {r.conv_id: r for r in read_back(sequences, ranks()).collect()}
    assert set(got) == {row[0] for row in turns}
    for conv_id, found in got.items():
        said = sorted((turn is None, turn or 0, role or "", text or "") for each, turn, role, text in turns if each == conv_id)
        learned = "".join(text for *_, role, text in said if role == "assistant")
        assert found.n_turns == len(said)
        assert found.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for *_, role, text in said).encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert found.formatted_chars == sum(len("".join(CONTROLS)) + len(escaped(role)) + len(escaped(text)) for *_, role, text in said)


def test_long_conversations_go_on_in_further_rows_of_whole_turns(spark, turns):
    rows = formatted(spark.createDataFrame([row for row in turns if row[0] == 70], "conv_id long, turn long, role string, text string"),
                     ranks(), longest=500).collect()
    assert [r.piece for r in rows] == list(range(len(rows))) and len(rows) > 10
    start, _, end = (encoding(ranks()).encode_single_token(control) for control in CONTROLS)
    assert all(r.ids[0] == start and r.ids[-1] == end and len(r.ids) == len(r.loss) <= 500 for r in rows)


def test_no_turns_give_no_sequences(spark, turns):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(formatted(none, ranks()), ranks()).collect() == []
