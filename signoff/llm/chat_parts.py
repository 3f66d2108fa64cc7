"""Formats chats whose turns hold typed content parts, and reads formatted chats back.

A turn's parts are flattened in order: text is written out, every other part becomes a numbered
placeholder, its reference is recorded and its expanded size is added to the chat's token count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings all start with "<|". In texts, "<", any backslashes and "|" gain one backslash.
ESCAPE, ESCAPED = r"<(\\*)\|", r"<\\$1|"
UNESCAPE, UNESCAPED = r"<\\(\\*)\|", r"<$1|"
# A role must not end its own mark either, so "|", any backslashes and ">" gain one there too.
ROLE_ESCAPE, ROLE_ESCAPED = r"\|(\\*)>", r"|\\$1>"
ROLE_UNESCAPE, ROLE_UNESCAPED = r"\|\\(\\*)>", r"|$1>"
END = "<|end|>"

# Tokens that a part other than text takes once a model expands its placeholder.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}

PARTS = "array<struct<type: string, text: string, uri: string>>"


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri")))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE, ESCAPED)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, UNESCAPED)


def part_tokens(part: Column) -> Column:
    """Expanded tokens of a part that is not text: by its type, 0 for unknown types."""
    sizes = F.create_map(*[F.lit(x) for pair in PART_TOKENS.items() for x in pair])
    return F.coalesce(F.get(F.array(F.element_at(sizes, F.coalesce(part["type"], F.lit("")))), F.lit(0)), F.lit(0))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per chat: ``formatted``, ``attachments`` in order and ``attachment_tokens``.

    ``turns`` has conv_id, turn, role and ``parts`` (:data:`PARTS`). A chat's turns follow ``turn``;
    equal turns follow role and parts, so that reruns agree. A null role, text or list of parts counts as empty and a
    null conv_id is a chat of its own. A chat is one string, so its turns meet in one row.
    """
    turns = turns.withColumn("parts", F.coalesce("parts", F.array().cast(PARTS)))
    other = F.filter("parts", lambda p: F.coalesce(p["type"], F.lit("text")) != "text")
    shown = F.transform(
        "parts",
        lambda p: F.when(F.coalesce(p["type"], F.lit("text")) == "text", escaped(p["text"])).otherwise(
            F.concat(F.lit("<|attached "), F.regexp_replace(p["type"], r"[|>\s]", ""), F.lit("|>"))
        ),
    )
    line = F.concat(F.lit("<|role "), F.regexp_replace(escaped(F.col("role")), ROLE_ESCAPE, ROLE_ESCAPED), F.lit("|>"), F.array_join(shown, ""), F.lit(END))
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            line.alias("line"),
            F.transform(other, lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"))).alias("attached"),
            F.aggregate(other, F.lit(0), lambda n, p: n + part_tokens(p)).alias("tokens"),
        ).alias("t"),
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return chats.select(
        "conv_id",
        F.array_join("t.line", "").alias("formatted"),
        F.flatten("t.attached").alias("attachments"),
        F.aggregate("t.tokens", F.lit(0), lambda a, b: a + b).alias("attachment_tokens"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role, text, loss) parsed from ``formatted``; texts are unescaped again.

    The loss mask covers what stands between an assistant's role mark and the end of its turn.
    """
    marked = F.slice(F.split("formatted", r"<\|end\|>"), 1, F.size(F.split("formatted", r"<\|end\|>")) - 1)

    def turn(line: Column) -> Column:
        at = F.instr(line, "|>")
        return F.struct(
            unescaped(F.regexp_replace(F.substring(line, F.lit(8), at - 8), ROLE_UNESCAPE, ROLE_UNESCAPED)).alias("role"),
            unescaped(F.substring(line, at + 2, F.length(line))).alias("text"),
            line.startswith("<|role assistant|>").alias("loss"),
        )

    return formatted.withColumn("turns", F.transform(marked, turn))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`read_chats` reads back: all turns, and the text under the loss mask."""
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        read_chats(formatted)
        .withColumns({"_loss": loss, "_all": every})
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2("_all", 256).alias("turns_sha256"),
            F.length("_loss").cast("long").alias("loss_chars"),
            F.sha2("_loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain-text conversations (conv_id, turn, role, text) and digests them as read back."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return chat_digests(format_chats(turns))
