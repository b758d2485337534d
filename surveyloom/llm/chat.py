"""Training text from conversations, written and read back with column expressions only.

A message is ``<|im_start|>role<|im_body|>text<|im_end|>``. Adjacent turns of one role share a
message, their texts parted by ``<|im_next|>``. Control strings of this and other common templates inside a
role or a text are broken by a word joiner after their first character, one more than stood
there before, so every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|im_start|>", "<|im_body|>", "<|im_next|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
JOINER = "⁠"
# What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{JOINER}*){_REST}", f"$1{JOINER}")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{JOINER}*){JOINER}{_REST}", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for every conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` (text, trained) make up ``formatted`` in order; a model is trained on those marked, the assistant's texts.
    Turns are in the order of ``turn`` (null first), ties in that of role and text; repeated rows stay. A null role or text is
    empty. Rows with a null conv_id form one conversation. A conversation
    is one value, so it has to fit into one row. Other columns are ignored.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    talks = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.array_agg("turn")).alias("turns"))

    # The places where a message begins divide the turns into messages.
    role = lambda i: F.get("turns", i)["role"]
    talks = talks.withColumn("begins", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != F.coalesce(role(i - 1), F.lit("")))))
    talks = talks.withColumn("messages", F.transform("begins", lambda i, k: F.struct(
        role(i).alias("role"), F.slice("turns", i + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - i)["text"].alias("texts"))))

    plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
    segments = F.flatten(F.transform("messages", lambda m: F.flatten(F.transform(m["texts"], lambda text, k: F.array(
        plain(F.when(k == 0, F.concat(F.lit(START), escape(m["role"]), F.lit(BODY))).otherwise(F.lit(NEXT))),
        F.struct(escape(text).alias("text"), (m["role"] == TRAINED_ROLE).alias("trained")),
        plain(F.when(k == F.size(m["texts"]) - 1, F.lit(END)).otherwise(F.lit(""))))))))
    return talks.select("conv_id", segments.alias("segments")).select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_start\|>")
    messages = F.slice(parts, 2, F.size(parts) - 1)
    parted = F.transform(messages, lambda m: F.split(F.regexp_replace(m, r"<\|im_end\|>$", ""), r"<\|im_body\|>"))
    return F.flatten(F.transform(parted, lambda m: F.transform(
        F.split(m[1], r"<\|im_next\|>"), lambda text: F.struct(unescape(m[0]).alias("role"), unescape(text).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``, what its formatted text holds once read back: turns and trained text, as counts and SHA-256."""
    talks = format_conversations(turns)
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    talks = talks.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
