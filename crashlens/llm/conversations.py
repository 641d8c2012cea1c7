"""Turn logged chat conversations into training texts.

A chat log often holds a conversation many times: one snapshot for each turn,
every one a beginning of the next. Only the longest is wanted. Each turn gets a
fingerprint of all turns up to it; a conversation whose last fingerprint is
that of an earlier turn in another one is a beginning of it, and an anti-join
removes it. Of conversations that are equal throughout, the one with the
smallest id stays.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: How a turn is written; the role and the text replace the braces.
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def turn_prefixes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """Distinct turns in order, each with its place and the fingerprint of all turns up to it.

    Repeated rows count once. Turns with the same number follow each other by
    role and text; a null number comes first. Rows without a conversation id
    belong to none and go. Null roles and texts are told apart from empty ones.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text")).where("conversation IS NOT NULL").distinct()
    order = W.partitionBy("conversation").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))

    def own(seed: str) -> F.Column:
        return F.xxhash64(F.lit(seed), "place", F.isnull("role"), "role", F.isnull("text"), "text")

    upto = W.partitionBy("conversation").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    return placed.withColumn("prefix", F.struct(
        F.bit_xor(own("a")).over(upto).alias("a"), F.bit_xor(own("b")).over(upto).alias("b")))


def maximal_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """Ids and lengths of the conversations that begin no longer one."""
    prefixes = turn_prefixes(turns, **columns).select("conversation", "place", "prefix")
    whole = prefixes.groupBy("conversation").agg(F.max(F.struct("place", "prefix")).alias("last")) \
        .groupBy("last.place", "last.prefix").agg(F.min("conversation").alias("conversation"))
    ends = prefixes.groupBy("conversation").agg(F.max("place").alias("end"))
    # Where every conversation goes on after a turn, as places and fingerprints without repeats.
    longer = prefixes.join(ends, "conversation").where("place < end").select("place", "prefix").distinct()
    return whole.join(longer, ["place", "prefix"], "left_anti").select("conversation", F.col("place").alias("n_turns"))


def render_conversations(turns: DataFrame, template: str = TURN, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Each maximal conversation as one text.

    Returns the conversation id, ``n_turns`` and ``text``. A null role is
    written ``unknown``, a null text as nothing.
    """
    names = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    kept = maximal_conversations(turns, **names)
    before, middle, after = template.replace("{text}", "{role}").split("{role}")
    said = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(middle),
                    F.coalesce("text", F.lit("")), F.lit(after))
    rows = turn_prefixes(turns, **names).select("conversation", "place", said.alias("said")).join(kept, "conversation")
    told = F.array_sort(F.collect_list(F.struct("place", "said")))
    return rows.groupBy("conversation", "n_turns").agg(
        F.array_join(F.transform(told, lambda x: x["said"]), "").alias("text")) \
        .select(F.col("conversation").alias(conversation), F.col("n_turns").cast("long").alias("n_turns"), "text")
