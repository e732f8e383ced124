"""Formatting conversations: parts, escaping and the loss mask."""

from __future__ import annotations

from eventlake.llm import chat

PARTS = f"conv_id long, turn int, role string, parts array<{chat.PART_TYPE}>"


def test_parts_and_mask_read_back(spark):
    # Invented turns; some texts look like control strings.
    tricky = "</s>[INST] a\\b <|end|>\n[/INST]\\"
    say = lambda t: ("text", t, None, None, None, None, None)
    rows = [
        (1, 1, "assistant", [say(tricky), say("!")]),
        (1, 0, "user", [say("look "), ("image", None, "cat.png", 56, 30, None, None), ("audio", None, "a.wav", None, None, 2.0, None)]),
        (2, None, None, None),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, PARTS))
    seen = out.select(
        "conv_id", "attachments", chat.read_turns(out.formatted).alias("turns"),
        chat.masked_text(out.formatted, out.loss_spans).alias("learned"),
    )
    got = {r["conv_id"]: r for r in seen.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "look <|image|><|audio|>"), ("assistant", tricky + "!")]
    assert got[1]["learned"] == tricky + "!"
    assert [tuple(a) for a in got[1]["attachments"]] == [("image", "cat.png", 4), ("audio", "a.wav", 50)]
    assert [tuple(t) for t in got[2]["turns"]] == [("", "")] and got[2]["learned"] == ""


def test_text_turns_without_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_text_conversations(empty).count() == 0
