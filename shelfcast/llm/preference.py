"""Preference examples from pairs of conversations: one prompt, two masked completions.

Works on one row per turn, so a conversation of any length is never gathered
in one place: the point where the two conversations part is found by
aggregation, and every turn is rendered on its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED, PROMPT = "chosen", "rejected", "prompt"


def turn_header(role: Column) -> Column:
    """What the chat template writes before a turn's text."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


#: What the chat template writes after a turn's text; an answer learns to end with it.
TURN_END = "\n<|end|>\n"


def preference_turns(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations as prompt and completions, one row per rendered turn.

    ``turns`` has ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``,
    ``role`` and ``text``. The longest common prefix is every turn before the
    first one in which the sides differ in role, text or number of rows; it
    is rendered once, as part "prompt". The rest of each side is its
    completion, as part "chosen" or "rejected".

    Returns ``pair_id, part, turn, role, text, loss_from``: concatenating
    ``text`` by ``turn`` within a part gives the template's string.
    ``loss_from`` is the number of leading characters of ``text`` that carry
    no loss; null if none of it does (the prompt, and turns that no assistant
    wrote).

    A null text is rendered as an empty one and a null role as "unknown"; rows
    without pair, turn or a known side take no part. Two equal conversations
    give a prompt only. If a side is missing, the other is all completion.
    Repeated turns are rendered as often as they occur; in the prompt, as
    often as on one side. Other columns are ignored.
    """
    known = turns.where(F.col("side").isin(CHOSEN, REJECTED) & F.col("pair_id").isNotNull()
                        & F.col("turn").isNotNull()).select(
        "pair_id", "side", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

    # Sides agree on a turn when all its rows have one fingerprint and each side has as many.
    message = F.sha2(F.concat_ws("\x00", "role", "text"), 256)
    on_chosen = F.sum((F.col("side") == CHOSEN).cast("int"))
    on_rejected = F.sum((F.col("side") == REJECTED).cast("int"))
    parted = (known.groupBy("pair_id", "turn")
              .agg((F.min(message) != F.max(message)).alias("differ"),
                   (on_chosen != on_rejected).alias("uneven"))
              .where("differ or uneven")
              .groupBy("pair_id").agg(F.min("turn").alias("fork")))

    placed = known.join(parted, "pair_id", "left").withColumn(
        "part", F.when(F.col("fork").isNull() | (F.col("turn") < F.col("fork")), PROMPT).otherwise(F.col("side")))
    header = turn_header(F.col("role"))
    learned = (F.col("part") != PROMPT) & (F.col("role") == "assistant")
    return (placed.where((F.col("part") != PROMPT) | (F.col("side") == CHOSEN))
            .select("pair_id", "part", "turn", "role",
                    F.concat(header, "text", F.lit(TURN_END)).alias("text"),
                    F.when(learned, F.char_length(header)).alias("loss_from")))
