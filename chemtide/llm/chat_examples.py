"""Training examples from conversations: one for each assistant turn.

An example is the text of all turns up to and including that reply, and only the
reply is trained on. A turn reads ``<|role|>text<|end|>``. Control strings inside
roles and texts get a backslash after their first character, and one more where
they have some already, so no text can end or begin a turn and reading takes
exactly the added ones away. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtide.llm.store import shared_folder

END = "<|end|>"
#: Beginnings of control strings, of this template and of other common ones, and the ends of role marks.
_CONTROL = (r"([<\[])%s(/?(?:s>|INST\]|SYS\]|<SYS>>)|\|)", r"(\|)%s(>)")


def escaped(text: Column) -> Column:
    """``text`` with one backslash added inside each control string."""
    for pattern in _CONTROL:
        text = F.regexp_replace(text, pattern % r"(\\*)", r"$1\\$2$3")
    return text


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    for pattern in reversed(_CONTROL):
        text = F.regexp_replace(text, pattern % r"\\(\\*)", r"$1$2$3")
    return text


def chat_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, text, loss_start, loss_end`` from ``turns (conv_id, turn, role, text)``.

    ``turn`` is the 0-based place of the last turn in the example; characters from
    ``loss_start`` up to ``loss_end`` are trained on. Turns after the last reply,
    or all if there is none, end in an example with nothing to train on, so every
    turn stands in the output. Turns go by ``turn``, then role and text, nulls
    first; a null role or text is an empty one. Rows without a conversation id
    belong to no conversation and are left out.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    talks = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.transform("said", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"), F.length(escaped(t["text"])).alias("size"),
            F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>"), escaped(t["text"]), F.lit(END)).alias("text"))).alias("said"))
    each = talks.select("conv_id", "said", F.posexplode("said").alias("turn", "last")).where(
        F.col("last.reply") | (F.col("turn") == F.size("said") - 1))
    text = F.array_join(F.transform(F.slice("said", 1, F.col("turn") + 1), lambda t: t["text"]), "")
    return each.select("conv_id", "turn", text.alias("text"), "last.reply", "last.size").select(
        "conv_id", "turn", "text",
        (F.length("text") - len(END) - F.when(F.col("reply"), F.col("size")).otherwise(0)).alias("loss_start"),
        (F.length("text") - len(END)).alias("loss_end"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: turns, trained text and sizes, with digests."""
    trained = unescaped(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    talks = examples.withColumn("trained", trained).groupBy("conv_id").agg(
        F.max_by("text", "turn").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("turn", "trained"))).alias("trained"))
    parts = F.filter(F.split("text", r"<\|end\|>"), lambda t: t != "")
    told = F.transform(parts, lambda t: F.concat(
        unescaped(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)), F.lit("\n"),
        unescaped(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")), F.lit("\n")))
    loss = F.array_join(F.transform("trained", lambda t: t["trained"]), "")
    return talks.select(
        "conv_id", F.size(parts).cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write the examples of ``turns`` to the shared folder and describe each conversation from there."""
    path = shared_folder(turns.sparkSession, "chat-examples")
    examples = chat_examples(turns)
    examples.write.option("compression", "zstd").parquet(path)
    return read_conversations(turns.sparkSession.read.schema(examples.schema).parquet(path))
