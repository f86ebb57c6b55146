"""Chat conversations as training text, with the parts to learn from marked.

A formatted conversation reads ``### role:``, a line break, the text and
``</turn>`` for each turn; neighbouring turns of one role share a header and are
parted by ``</part>``. A backslash goes into every such control string that
occurs inside a text, and before every backslash, so that marks in the output
are always real ones and ``parse_turns`` gets back the exact turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, PART, HEADER = "</turn>\n", "</part>\n", "### "
LEARNED_ROLE = "assistant"
INSIDE_CONTROL = r"\\|(?<=<)(?=/(?:turn|part)>)|(?<=#)(?=## )|(?<=:)(?=\n)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, INSIDE_CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, segments, formatted)``, one row per conversation.

    ``segments`` are the pieces of the formatted text in order; ``learned`` is
    true for the assistant's words, which the loss covers, and false for the
    marks and everyone else's words. Turns are taken by number, then role, then
    text; repeated rows are repeated turns. Null roles and texts count as empty.
    """
    fields = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(
        F.sort_array(F.collect_list(fields)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        header = F.concat(F.lit(HEADER), escape(t["role"]), F.lit(":\n"))
        mark = (F.when(i == 0, header).when(before == t["role"], F.lit(PART))
                .otherwise(F.concat(F.lit(TURN), header)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("learned")),
                       F.struct(escape(t["text"]).alias("text"),
                                (t["role"] == LEARNED_ROLE).alias("learned")))

    end = F.array(F.struct(F.lit(TURN).alias("text"), F.lit(False).alias("learned")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return (ordered.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def parse_turns(formatted: Column) -> Column:
    """The turns, as structs of role and text, read from a formatted text."""
    def parts(block: Column) -> Column:
        at = F.instr(block, ":\n")
        role = unescape(F.substring(block, len(HEADER) + 1, at - len(HEADER) - 1))
        body = F.split(F.substring(block, at + 2, F.length(block)), PART)
        return F.transform(body, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, TURN)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), parts))


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation: its turns and learned text as read from the output."""
    learned = unescape(F.array_join(F.transform(
        F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), ""))
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                            learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
