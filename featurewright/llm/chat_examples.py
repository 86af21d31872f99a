"""Chat formatting: one training example for every assistant reply.

An example's text holds all turns up to a reply; only the reply is trainable.
Turns after the last reply form a last example without a trainable part, so
the examples of a conversation always hold all of it.

Template of a turn: ``<s>[INST] role [/INST]text</s>``.  Where a text or role
holds one of the control strings, a backslash goes in after its first
character; a string that already looks escaped gets one backslash more, so
removing one restores the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
_REST = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(?=" + _REST + ")", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(?=" + _REST + ")", "$1$2")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Explode conversations into prefix-target examples.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are
    ignored.  Turns are ordered by ``turn`` (null first), then role and text;
    repeated rows are turns of their own.  A null text or role is empty.
    Returns ``conv_id, example`` (from 1)``, text, loss_start, loss_length``:
    code points ``loss_start`` to ``loss_start + loss_length`` are trainable.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"))).alias("pieces"))
    ends = F.filter(F.sequence(F.lit(1), F.size("pieces")),
                    lambda i: F.element_at("pieces", i)["reply"] | (i == F.size("pieces")))
    targets = pieces.select("conv_id", "pieces", F.posexplode(ends).alias("at", "upto"))
    last = F.element_at("pieces", F.col("upto"))
    context = F.array_join(F.transform(F.slice("pieces", 1, F.col("upto") - 1),
                                       lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return (targets.select("conv_id", (F.col("at") + 1).alias("example"), F.concat(context, last["head"]).alias("before"),
                           last["body"].alias("body"), last["reply"].alias("reply"))
            .select("conv_id", "example", F.concat("before", "body", F.lit(CLOSE)).alias("text"),
                    F.length("before").cast("long").alias("loss_start"),
                    F.when(F.col("reply"), F.length("body")).otherwise(0).cast("long").alias("loss_length")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover conversations from formatted examples alone.

    The longest example of a conversation holds all its turns; the trainable
    parts of all examples, in order, are its replies.  Returns ``conv_id,
    n_turns, turns_sha256`` (over role, line feed, text, line feed of each
    turn)``, loss_chars, loss_sha256, formatted_chars``.
    """
    each = F.struct("example", unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))).alias("reply"))
    read = examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"), F.sort_array(F.collect_list(each)).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    # Each turn ends with the closing mark, which escaped texts can't hold.
    turns = F.slice(F.split("text", CLOSE, -1), 1, F.size(F.split("text", CLOSE, -1)) - 1)
    halves = F.transform(turns, lambda t: F.split(F.substring(t, len(OPEN) + 1, F.length(t)), r" \[/INST\]", 2))
    read = read.select(
        "conv_id", "formatted_chars", F.array_join(F.col("replies.reply"), "").alias("loss"), F.size(turns).alias("n_turns"),
        F.array_join(F.transform(halves, lambda h: F.concat(unescape(h[0]), F.lit("\n"), unescape(h[1]), F.lit("\n"))), "").alias("turns"))
    return read.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
