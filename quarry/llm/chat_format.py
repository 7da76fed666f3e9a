"""Chat transcripts as training examples: one example per assistant reply.

A conversation is written as marked turns, ``### role: text</turn>`` with a
line break after each.  Control strings inside roles and texts are escaped,
so they can never be read as marks, and ``parse_turns`` restores every turn
exactly.  ``reply_examples`` then gives each assistant turn an example of its
own: all turns before it as context, and only the reply trainable.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
# Escapes in the order of writing; every backslash of the input becomes \b first,
# so reading them back in reverse order is exact.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (TURN_END, "\\t"), (ROLE_END, "\\c"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text",
                         reply_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``replies``.

    ``replies`` holds, in order, the character span (zero-based ``start``,
    exclusive ``end``) of every reply of ``reply_role`` inside ``formatted``.
    Turns are ordered by number; rows with equal numbers (repeated rows
    included) all stay, ordered by role and text.  A null role or text is
    empty, rows without conversation id form one conversation, columns other
    than the four named are ignored, and an empty table gives no rows.
    """
    empty = F.lit("")
    marked = (turns.select(F.col(conv).alias("conv_id"), F.col(turn).alias("turn"),
                           F.coalesce(F.col(role), empty).alias("role"),
                           F.coalesce(F.col(text), empty).alias("text"))
              .select("conv_id", "turn", "role", "text",
                      F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias("head"),
                      escape(F.col("text")).alias("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("head") + F.length("body") + F.lit(len(TURN_END) + 1)
    placed = marked.select(
        "conv_id", F.row_number().over(order).alias("position"), "role",
        F.concat("head", "body", F.lit(TURN_END + "\n")).alias("line"),
        (F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("body") - F.lit(len(TURN_END) + 1)).alias("start"),
        F.length("body").alias("chars"))
    reply = F.when(F.col("role") == reply_role,
                   F.struct("start", (F.col("start") + F.col("chars")).alias("end")))
    lines = F.array_sort(F.collect_list(F.struct("position", "line")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("formatted"),
        F.array_sort(F.collect_list(reply)).alias("replies"))


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One row per reply: ``conv_id``, ``example`` (from 0), ``text``,
    ``loss_start`` and ``loss_end``.

    ``text`` is the conversation up to and including the reply; only the
    characters from ``loss_start`` to ``loss_end`` are trainable.  The texts
    are prefixes of one string, cut when a row is read, so a reader that
    needs only a part of them never holds them all.
    """
    return (formatted.select("conv_id", "formatted", F.posexplode("replies").alias("example", "_reply"))
            .select("conv_id", "example",
                    F.substring("formatted", F.lit(1), F.col("_reply.end").cast("int")).alias("text"),
                    F.col("_reply.start").alias("loss_start"), F.col("_reply.end").alias("loss_end")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    lines = F.split(formatted, TURN_END + "\n")
    turns = F.slice(lines, F.lit(1), F.size(lines) - 1)
    def read(line: Column) -> Column:
        mark = F.locate(ROLE_END, line)
        return F.struct(unescape(line.substr(F.lit(len(TURN_START) + 1), mark - len(TURN_START) - 1)).alias("role"),
                        unescape(line.substr(mark + len(ROLE_END), F.length(line))).alias("text"))
    return F.transform(turns, read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Fingerprints of the formatted conversations, read back from the output:
    the turns parsed from the text, and all text under the loss masks."""
    formatted = format_conversations(turns)
    whole = formatted.select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    whole = whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"), "formatted_chars")
    masked = reply_examples(formatted).select(
        F.col("conv_id").alias("_conv"), "example",
        unescape(F.col("text").substr((F.col("loss_start") + 1).cast("int"),
                                      (F.col("loss_end") - F.col("loss_start")).cast("int"))).alias("reply"))
    replies = F.array_sort(F.collect_list(F.struct("example", "reply")))
    loss = masked.groupBy("_conv").agg(F.array_join(F.transform(replies, lambda r: r["reply"]), "").alias("loss"))
    text = F.coalesce("loss", F.lit(""))
    return (whole.join(loss, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select("conv_id", "n_turns", "turns_sha256", F.length(text).cast("long").alias("loss_chars"),
                    F.sha2(text, 256).alias("loss_sha256"), "formatted_chars"))


def read_conversations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "conversations"))
