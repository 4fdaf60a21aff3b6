"""Conversations as training examples, one per assistant turn, made with SQL functions alone.

Each example holds every turn up to one assistant turn, and only that turn's text is trained on. Turns
are marked by control strings that cannot come from a text: where a text has one of their characters,
it is escaped, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn reads `### role:` line feed, text, `</turn>` line feed. `#`, `<` and `\` never stand in a
# formatted text as they are, and after `\` always comes one of these letters.
_OPEN, _AFTER_ROLE, _CLOSE = "### ", ":\n", "</turn>\n"
# A role holds no `:` either, since that ends it.
_ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l"}
_ROLE_ESCAPES = {**_ESCAPES, ":": "\\c"}
_TURN = r"(?s)^### ([^:]*):\n(.*)$"


def escape(text: Column, escapes: dict[str, str] = _ESCAPES) -> Column:
    for char, code in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(_ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_end) from rows (conv_id, turn, role, text).

    Turns follow `turn`, then role and text where it repeats or is null; repeated rows are turns of
    their own. Null roles and texts count as empty. The span to train on, in code points and without
    its end, covers the escaped text of the last turn. Turns after the last assistant turn, or all of
    a conversation without one, make a last example with an empty span, so nothing is lost. Rows
    without `conv_id` are left out, as are other columns.
    """
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"),
                            F.coalesce("text", empty).alias("text")).alias("t"))
    chats = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(
                 (t.role == trained_role).alias("trained"),
                 F.length(escape(t.text)).alias("length"),
                 F.concat(F.lit(_OPEN), escape(t.role, _ROLE_ESCAPES), F.lit(_AFTER_ROLE),
                          escape(t.text), F.lit(_CLOSE)).alias("marked"))).alias("turns")))
    last = F.expr("filter(sequence(1, size(turns)), i -> turns[i - 1].trained or i = size(turns))")
    return (chats.select("conv_id", "turns", F.posexplode(last).alias("example", "n"))
            .select("conv_id", "example", F.col("turns")[F.col("n") - 1].alias("target"),
                    F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n")),
                                             lambda t: t.marked), "").alias("formatted"))
            .withColumn("loss_end", F.length("formatted") - len(_CLOSE))
            .select("conv_id", "example", "formatted",
                    F.expr("loss_end - if(target.trained, target.length, 0)").alias("loss_start"),
                    "loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.filter(F.split(formatted, _CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, _TURN, 1)).alias("role"),
        unescape(F.regexp_extract(p, _TURN, 2)).alias("text")))


def digest_chats(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their formatted text: `n_turns`, a
    digest of all roles and texts, the length and digest of all text that is trained on, and
    `formatted_chars`, the length of all its examples."""
    trained = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    chats = (examples.withColumn("trained", unescape(trained)).groupBy("conv_id").agg(
        F.max(F.struct("example", "formatted")).alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))),
                                 lambda e: e.trained), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
        .withColumn("turns", read_turns(F.col("whole.formatted"))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
