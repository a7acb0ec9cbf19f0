"""Folding, rendering and reading back chat logs. All turns are made up for the test."""

import hashlib

from civiclink.llm.chat import conversation_digests, fold_events, read_back, render

EVENTS = [
    (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"), (1, 0, 2, "delta", "user", "lo"),
    (1, 1, 3, "delta", "assistant", "draft"), (1, 1, 4, "regenerate", "assistant", "<|end|>\n"), (1, 1, 5, "delta", "assistant", "\\|x|>é"),
    (1, 2, 9, "delta", None, "new"), (1, 2, 8, "edit", "us|>er", None), (1, 2, 7, "delta", "user", "old"),
    (2, 0, 1, "delta", None, None), (None, 0, 1, "delta", "assistant", "orphan"),
]


def test_events_fold_and_survive_the_template(spark):
    messages = fold_events(spark.createDataFrame(EVENTS, "conv_id long, message long, seq long, kind string, role string, text string"))
    got = {(r.conv_id, r.message): (r.role, r.text) for r in messages.collect()}
    assert got == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "<|end|>\n\\|x|>é"), (1, 2): ("us|>er", "new"), (2, 0): (None, ""), (None, 0): ("assistant", "orphan")}
    back = read_back(render(messages)).collect()
    assert {(r.conv_id, r.message): (r.role or None, r.text) for r in back} == got
    assert {r.trained for r in back} == {"", "<|end|>\n\\|x|>é", "orphan"}


def test_digests_cover_turns_in_order(spark):
    messages = spark.createDataFrame([(4, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(12)], "conv_id long, message long, role string, text string")
    row = conversation_digests(read_back(render(messages))).first()
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\nt{i}\n" for i in range(12))
    assert (row.n_turns, row.turns_sha256) == (12, hashlib.sha256(turns.encode()).hexdigest())
    assert row.loss_sha256 == hashlib.sha256("".join(f"t{i}" for i in range(1, 12, 2)).encode()).hexdigest()
    assert (row.loss_chars, row.formatted_chars) == (13, sum(len(render_one) for render_one in (r.segment for r in render(messages).collect())))
