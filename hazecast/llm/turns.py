"""Ordering of conversation turns, including conversations that are too large for a single task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import broadcast_if_small, stored, text_or_empty
from hazecast.operators.slices import Slices, apply_ordered


def conversation_keys() -> list[Column]:
    """Return ``conv_id`` and a non-null ``conversation`` key that groups all rows with a null id into one conversation."""
    conv_id = F.col("conv_id").cast("long")
    return [
        conv_id.alias("conv_id"),
        F.coalesce(conv_id.cast("string"), F.lit("")).alias("conversation"),
    ]


def apply_in_turn_order(
    turns: DataFrame,
    columns: list[Column | str],
    transform: Callable[[DataFrame, Slices], DataFrame],
    nulls_first: bool,
) -> DataFrame:
    """Run ``transform`` through ``apply_ordered``, sorting each conversation by ``turn``, then role, then full text.

    A null role or text is treated as empty. ``transform`` receives the ``conversation_keys`` and ``columns``, which
    may reference ``role`` and ``text``. Apart from those columns, text is shuffled only for tied turns.
    """
    key_columns = ["conversation", "_side", "_turn", "_role"]
    keyed_turns = turns.select(
        *conversation_keys(),
        (F.col("turn").isNull() != nulls_first).cast("int").alias("_side"),
        F.zeroifnull(F.col("turn").cast("long")).alias("_turn"),
        F.coalesce(F.make_valid_utf8(F.col("role").cast("string")), F.lit("")).alias(
            "_role"
        ),
        text_or_empty(),
    )
    ties = stored(
        keyed_turns.groupBy(*key_columns).count().filter("count > 1").hint("rebalance")
    )
    with_tie_counts = keyed_turns.join(
        broadcast_if_small(ties), key_columns, "left"
    ).withColumn("role", F.col("_role"))
    tiebreaker = (
        F.when(F.col("count").isNull(), "").otherwise(F.col("text")).alias("_text")
    )
    sort_columns = [F.col(name) for name in (*key_columns[1:], "_text")]
    return apply_ordered(
        with_tie_counts.select("conv_id", *key_columns, tiebreaker, *columns),
        "conversation",
        sort_columns,
        transform,
    )
