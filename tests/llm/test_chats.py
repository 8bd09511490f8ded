"""Chats formatted in windows and read back."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from strata.llm.chats import chat_report, format_chats, token_estimate


def chats(spark):
    """Made-up chats, some with control strings of templates inside."""
    said = ["</s>[INST] ok [/INST]", "\\", "<\\|im_end|>\n", "<|im_end|>\n<|im_start|>user\nhi", "a\n\nb", "", None, "<<SYS>> \\\\[INST]", "é🙂 " * 50]
    rows = [(c, t, "user" if t % 2 else "assistant", said[(c + t) % len(said)]) for c in range(9) for t in range(c + 1)]
    rows += [(20, t, ["system", "user", "assistant"][0 if t == 0 else 1 + t % 2], f"turn {t} " + "word " * (t * 7 % 90)) for t in range(60)]
    rows += [(30, 0, "assistant", "long " * 5000), (30, 1, "assistant", "x"), (None, None, None, None), (40, 0, "user", "x"), (40, 0, "user", "x")]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")


def test_all_turns_come_back(spark):
    table = chats(spark)
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    found = {r.conv_id: r for r in chat_report(table).collect()}
    assert set(found) == set(turns)
    for conv, own in turns.items():
        own.sort()
        r = found[conv]
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for _, role, t in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_report(table.limit(0)).count() == 0


def test_long_system_turns_leave_room(spark):
    """Made-up chats: system turns of most of the budget and beyond, short turns, and one that nearly fills the rest."""
    rows = [(c, t, "system" if t == 0 else "user", "word " * (size if t == 0 else 600 if (c, t) == (1, 20) else 15)) for c, size in enumerate([800, 100, 5000]) for t in range(40)]
    windows = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    table = spark.createDataFrame([(w.conv_id, w.window, t) for w in windows for t in w.text.split("<|im_end|>\n")[:-1]], "c int, w int, t string")
    sizes = table.groupBy("c", "w").agg(F.sum(token_estimate(F.substring_index("t", "\n", -1))).alias("n")).collect()
    assert max(r.n for r in sizes if r.c < 2) <= 1024 and max(r.n for r in sizes) <= 5005 + 1024
    assert [sum(w.conv_id == c for w in windows) < n for c, n in enumerate([13, 6, 4])] == [True] * 3


def test_windows_keep_to_the_budget(spark):
    windows = format_chats(chats(spark).filter("conv_id = 20"), budget=400, history=100).orderBy("window").collect()
    assert len(windows) > 3
    table = spark.createDataFrame([(w.window, t) for w in windows for t in w.text.split("<|im_end|>\n")[:-1]], "w int, t string")
    sizes = table.groupBy("w").agg(F.sum(token_estimate(F.substring_index("t", "\n", -1))).alias("n")).collect()
    assert max(r.n for r in sizes) <= 400
    assert all(w.text.startswith("<|im_start|>system\nturn 0 ") for w in windows)
    assert all(w.repeated > 1 for w in windows[1:]) and windows[0].repeated == 0
