"""Snapshot removal and rendering against comparing all conversations in memory."""

import random

from panelcast.llm.chat import STRETCH_TURNS, format_chats, maximal_conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(chats):
    keep = set()
    for i, turns in chats.items():
        longer = any(len(o) > len(turns) and o[: len(turns)] == turns for o in chats.values())
        if not longer and not any(o == turns and j < i for j, o in chats.items()):
            keep.add(i)
    return keep


def test_snapshots_of_longer_conversations_go(spark):
    # Chat turns are made up for the test.
    rng = random.Random(6)
    chats = {}
    for i in range(150):
        start = chats[rng.randrange(i)] if i and rng.random() < 0.7 else []
        chats[i] = start[: rng.randrange(len(start) + 1)] + [(rng.choice(["user", "bot"]), rng.choice("abc")) for _ in range(rng.randrange(1, 4))]
    chats[200] = [("user", "long")] * (2 * STRETCH_TURNS + 10)
    for n, size in enumerate((STRETCH_TURNS - 1, STRETCH_TURNS, STRETCH_TURNS + 1, 2 * STRETCH_TURNS + 10)):
        chats[201 + n] = chats[200][:size]
    rows = [(i, t, role, text) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)
    assert {r.conv_id for r in maximal_conversations(table).collect()} == expected(chats)
    texts = {}
    for r in sorted(format_chats(table).collect()):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    assert texts == {i: "".join(f"<|im_start|>{a}\n{b}<|im_end|>\n" for a, b in chats[i]) for i in expected(chats)}


def test_missing_values_and_empty_table(spark):
    # Chat turns are made up for the test.
    rows = [(1, None, "user", "first"), (1, 0, None, "x"), (1, 1, "bot", None), (None, 0, "user", "lost"), (2, 0, "user", "%s")]
    got = {(r.conv_id, r.part): r.text for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (1, -1): "<|im_start|>user\nfirst<|im_end|>\n",
        (1, 0): "<|im_start|>\nx<|im_end|>\n<|im_start|>bot\n<|im_end|>\n",
        (2, 0): "<|im_start|>user\n%s<|im_end|>\n",
    }
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
