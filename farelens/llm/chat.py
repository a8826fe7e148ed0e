"""Chat transcripts rendered for training, one per logged conversation that no
other log continues.

Chat services log a conversation again after every turn, so most logs are the
beginning of a longer one.  Every log gets a rolling hash of its turns; a log
whose whole hash is also the hash of a longer log's beginning is dropped by an
anti-join, and of equal logs one is kept.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.tables import table_path


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: the rolling hashes ``a`` and ``b`` of the conversation up
    to it, and whether it is the ``last`` one."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").isNull(), "turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order)).withColumn("last", F.lead("place").over(order).isNull())
    # The place is hashed with its turn, so the order of turns counts although XOR has none.
    said = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select("conv_id", "last", F.bit_xor(F.xxhash64(F.lit(1), *said)).over(so_far).alias("a"),
                         F.bit_xor(F.xxhash64(F.lit(2), *said)).over(so_far).alias("b"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``turns`` (role and text in order) of every
    conversation that is not the beginning of another one.

    ``turns`` has the columns conv_id, turn, role and text.  A turn that was
    delivered twice as equal rows counts once.  Turns without a number come last
    and equal numbers are ordered by role and text.  Of equal conversations the
    one with the smallest id is kept; rows without conv_id belong to none.
    """
    delivered = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    # One shuffle by conversation serves both removing repeats and rolling the hashes.
    beginnings = _beginnings(delivered.repartition("conv_id").dropDuplicates())
    shorter = beginnings.filter(~F.col("last")).select("a", "b").distinct()
    kept = (beginnings.filter("last").join(shorter, ["a", "b"], "left_anti")
            .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id")).select("conv_id"))
    entry = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    logs = delivered.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(F.array_sort(F.collect_set(entry)).alias("turns"))
    return logs.select("conv_id", F.size("turns").alias("n_turns"),
                       F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def render_chat(turns: Column, start: str = "<|im_start|>", end: str = "<|im_end|>") -> Column:
    """Turns as one text.  Markers that a speaker typed are broken up with a
    space, so no text can pass for a turn of its own.  A NULL role is rendered as
    ``unknown`` and a NULL text as an empty one."""
    def plain(value: Column) -> Column:
        return F.replace(F.replace(value, F.lit(start), F.lit(start.replace("<|", "< |"))), F.lit(end), F.lit(end.replace("<|", "< |")))

    def one(turn: Column) -> Column:
        return F.concat(F.lit(start), plain(F.coalesce(turn["role"], F.lit("unknown"))), F.lit("\n"),
                        plain(F.coalesce(turn["text"], F.lit(""))), F.lit(end + "\n"))

    return F.array_join(F.transform(turns, one), "")


def chat_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rendered transcripts of all conversations that no other log continues."""
    logs = longest_conversations(spark.read.parquet(table_path(base_dir, "conversations")))
    return logs.select("conv_id", "n_turns", render_chat(F.col("turns")).alias("transcript"))
