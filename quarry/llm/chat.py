"""Chat formatting of conversations whose turns hold text, images, audio and documents.

A turn's content is a list of typed parts.  Text parts go into the turn as they are, other parts
become placeholders in their place, and the attachments they stand for are listed in that order
with the tokens each will take in the model's input.

Turns are written ``<|im_start|>role<|im_sep|>content<|im_end|>``.  Every control string begins with
``<|``; inside a role or text a backslash goes between those two signs, and one more where
backslashes are there already, so that no text can close its turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_TEXT, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Tokens in the model's input for each unit of an attachment: image tiles, seconds, pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PART_TYPE = "struct<type: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_content(text: Column) -> Column:
    """The content of a turn that holds only ``text``."""
    nothing = F.lit(None)
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.alias("text"),
            nothing.cast("string").alias("ref"),
            nothing.cast("bigint").alias("units"),
        )
    )


def flatten_parts(content: Column) -> Column:
    """The formatted form of a turn's parts: escaped text, and a placeholder for each part of another kind.

    Neighbouring texts are joined first, so no control string can arise between them.
    """

    def add(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        known = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        text = F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))
        return F.struct(
            F.when(known, placeholder).otherwise(so_far["done"]).alias("done"), F.when(known, F.lit("")).otherwise(text).alias("text")
        )

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(content, nothing, add, lambda all_: F.concat(all_["done"], escape(all_["text"])))


def attachment(part: Column) -> Column:
    """Reference and expanded token count of one part that isn't text."""
    per_unit = F.coalesce(*(F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()))
    return F.struct(
        part["type"].alias("type"),
        part["ref"].alias("ref"),
        (F.coalesce(part["units"], F.lit(1)) * per_unit).alias("tokens"),
    )


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, and which parts of it a model is trained on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``content`` (array of ``PART_TYPE``).  Returns

    * ``conv_id``, ``formatted``;
    * ``pieces``: the formatted text cut where training begins and ends, as ``text`` and ``loss``;
    * ``attachments``: ``type``, ``ref`` and ``tokens`` of each placeholder, in order;
    * ``attachment_tokens``: their sum.

    Turns stand in order of ``turn``, equal ones by role and content, null first.  A null role or
    content is empty.  Parts of other types count as text.  Repeated rows are repeated turns, and
    rows without ``conv_id`` form one conversation.  A conversation becomes one row, so the longest
    one has to fit in a task's memory.
    """
    body = flatten_parts(F.coalesce("content", F.array().cast(f"array<{PART_TYPE}>")))
    kept = F.filter("content", lambda part: part["type"].isin(*TOKENS_PER_UNIT))
    one = turns.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            body.alias("body"),
            F.coalesce(F.transform(kept, attachment), F.array()).alias("attachments"),
        ).alias("one"),
    )

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(TURN_TEXT))
        trained = F.coalesce(turn["role"] == trained_role, F.lit(False))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["body"].alias("text"), trained.alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        one.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("one")).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", pieces)).alias("pieces"),
            F.flatten("turns.attachments").alias("attachments"),
        )
        .select(
            "conv_id",
            F.array_join("pieces.text", "").alias("formatted"),
            "pieces",
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of ``role`` and ``text``, placeholders included."""
    turns = F.split(formatted, r"<\|im_end\|>")
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, TURN_TEXT, 1).substr(F.lit(len(TURN_START) + 1), F.length(turn))).alias("role"),
            unescape(F.substring_index(turn, TURN_TEXT, -1)).alias("text"),
        ),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of every conversation, read back from its formatted text.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``turns_sha256`` covers
    role and text of each turn, a line break after either; ``loss_chars`` and ``loss_sha256`` cover
    the text that a model is trained on.
    """
    turns = conversations.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content"))
    trained = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    return (
        format_chats(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
            ).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
