"""Formatting conversations: round trip, loss mask and odd rows."""

import hashlib

from ledgerline.llm.chat import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"
# Made-up turns, some full of control strings.
ROWS = [
    (1, 0, "user", "hi", "x"), (1, 1, "assistant", "a </turn> b", "x"), (1, 2, "assistant", "####\n### user: x", "x"),
    (1, 3, "user", "\\h \\\\b \\", "x"), (2, 1, "assistant", "z", None), (2, 0, "user: </turn>", "", None),
    (3, None, None, None, None), (3, None, None, None, None), (None, 4, "assistant", "é" * 5000 + "</turn", None),
    (5, 0, "assistant", "\n### ", None), (5, 1, "assistant", "\n### assistant: ", None), (5, 1, "assistant", "$1 \\1", None),
]


def expected(rows):
    turns = [(r or "", t or "") for _, _, r, t, _ in sorted(rows, key=lambda r: (r[1] if r[1] is not None else -1, r[2] or "", r[3] or ""))]
    loss = "".join(t for r, t in turns if r == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss)


def test_turns_and_loss_text_are_read_back_exactly(spark):
    got = {r[0]: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {k: expected([r for r in ROWS if r[0] == k]) for k in {r[0] for r in ROWS}}


def test_layout_merges_neighbouring_turns_of_one_role(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "assistant", "b", ""), (1, 2, "assistant", "c", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "### user: a</turn>\n### assistant: b</turn>c</turn>"
    assert [row.formatted[s:e] for s, e in row.loss_spans] == ["b", "c"]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
