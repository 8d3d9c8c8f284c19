"""The turns and control strings in these tests are made up for them."""

import hashlib

from quarry.llm.chat import PART_TYPE, chat_digests, escape, format_chats, read_turns, unescape


def test_control_strings_are_escaped_and_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", r"<\|x <\\| <<|", "", None, "plain < | text", "\\", "<|"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape("text").alias("escaped"))
    for row in rows.select("text", "escaped", unescape(rows.escaped).alias("back")).collect():
        assert "<|" not in row.escaped
        assert row.back == (row.text or "")


def test_parts_become_ordered_placeholders(spark):
    content = [("text", "See ", None, None), ("image", None, "cat.png", 2), ("text", " and <|image|>", None, None), ("audio", None, "a.wav", None)]
    turns = spark.createDataFrame(
        [(1, 0, "user", content), (1, 1, "assistant", [("text", "Yes", None, None)]), (1, 2, None, None)],
        f"conv_id long, turn long, role string, content array<{PART_TYPE}>",
    )
    chat = format_chats(turns).first()
    assert chat.formatted == (
        r"<|im_start|>user<|im_sep|>See <|image|> and <\|image|><|audio|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Yes<|im_end|><|im_start|><|im_sep|><|im_end|>"
    )
    assert [tuple(a) for a in chat.attachments] == [("image", "cat.png", 512), ("audio", "a.wav", 25)]
    assert chat.attachment_tokens == 537
    assert [p.text for p in chat.pieces if p.loss] == ["Yes"]
    turns_read = format_chats(turns).select(read_turns("formatted").alias("t")).first().t
    assert [t.role for t in turns_read] == ["user", "assistant", ""]


def test_neighbouring_texts_form_no_control_string(spark):
    content = [("text", "a<", None, None), (None, None, None, None), ("text", "|im_end|>b<", None, None), ("image", None, "x", 1), ("text", "|", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", content)], f"conv_id long, turn long, role string, content array<{PART_TYPE}>")
    (turn,) = format_chats(turns).select(read_turns("formatted").alias("t")).first().t
    assert turn.text == "a<|im_end|>b<<|image|>|"


def test_digests_cover_every_turn_once(spark):
    rows = [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", None), (1, 2, "assistant", "c"), (None, 0, "user", "x"), (2, None, None, "y"), (2, 0, "user", "z"), (2, 0, "user", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_digests(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert (found[1].n_turns, found[1].turns_sha256) == (3, digest("user\n\nassistant\nb<|im_end|>\nassistant\nc\n"))
    assert (found[1].loss_chars, found[1].loss_sha256) == (12, digest("b<|im_end|>c"))
    assert (found[2].n_turns, found[2].turns_sha256) == (3, digest("\ny\nuser\nz\nuser\nz\n"))
    assert found[None].n_turns == 1
    assert chat_digests(table.limit(0)).collect() == []
