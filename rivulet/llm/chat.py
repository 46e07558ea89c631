"""Conversations as training text, with a mask of what the model learns to say.

A conversation is one line of marked messages::

    <|im_start|>user\\nHello.<|im_end|>\\n<|im_start|>assistant\\nHi.<|im_end|>\\n

Adjacent turns of one role share a message, with ``<|im_sep|>`` between them.
Inside roles and texts every ``<|`` gets a backslash after its ``<``, and one
more if it has some already, so no text can pass for a mark and all can be
read back.  Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LINE = "<|nl|>"  # a line break inside a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): ``formatted`` and ``segments``.

    ``segments`` (text, loss) are the formatted text in pieces; loss marks the
    texts of ``learnt_role``, the part to learn from.  Turns are ordered by
    turn, equal ones by role and text, nulls first; repeated rows are turns of
    their own.  Null roles and texts count as empty.  Rows of a null conv_id
    are one conversation.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A conversation becomes a single value here, as it is a single training text.
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        """A turn's opening mark, its text, and its closing mark unless the next turn goes on."""
        same_before = (i > 0) & (F.get("roles", i - 1) == t.role)
        same_after = F.coalesce(F.get("roles", i + 1) == t.role, F.lit(False))
        opening = F.concat(F.lit(START), F.replace(escape(t.role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.when(same_before, SEPARATOR).otherwise(opening), F.lit(False)),
                       piece(escape(t.text), t.role == learnt_role),
                       piece(F.when(same_after, "").otherwise(END + "\n"), F.lit(False)))

    return (sorted_turns.withColumn("roles", F.col("turns.role"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns (role, text) and learnt text (loss_text) of formatted conversations, from ``formatted`` and ``segments``."""
    messages = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda m: m != "")

    def turns(message: Column) -> Column:
        body = F.substring(message, len(START) + 1, 2147483647)
        role = unescape(F.replace(F.substring_index(body, "\n", 1), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.regexp_replace(body, r"^[^\n]*\n", ""), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    learnt = F.filter("segments", lambda s: s.loss)
    return formatted.select("conv_id", F.flatten(F.transform(messages, turns)).alias("turns"),
                            F.array_join(F.transform(learnt, lambda s: unescape(s.text)), "").alias("loss_text"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of what was read."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
