"""Assign rows to shards by jump consistent hashing, with column functions only.

A key's shard is found by jumps: from shard b the key leaves for
``floor((b + 1) / r)``, r being a pseudo-random number in (0, 1] drawn from the
key and b alone, until a jump leads past the last shard. No table of ring
positions exists, every shard gets the same share of keys, and a further shard
takes 1/(n+1) of the keys while no key moves between the old ones.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.settings import written_table

# Rows are numbered in groups, so that no task sorts a whole shard: so many per shard
# at least, and more as the table grows.
LEAST_GROUPS = 64
ROWS_PER_GROUP = 4_000_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        # 31 random bits give r = (bits + 1) / 2^31.
        bits = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33)
        target = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / (bits + 1))).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), target.alias("next"))
        ).otherwise(state)

    # Each jump leads to a higher shard, so there are at most as many as shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["at"].cast("int"))


def assign_shards(rows: DataFrame, key_column: str, shards: int, shard_column: str = "shard") -> DataFrame:
    """Add the shard of each row; an existing column of that name is replaced.

    Rows with equal keys, null included, share a shard. An empty table stays empty.
    """
    return rows.withColumn(shard_column, jump_shard(F.col(f"`{key_column}`"), shards))


def number_slots(rows: DataFrame, key_column: str, shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are counted per shard and hashed group of keys; a row's slot is the
    number of rows in its shard's earlier groups plus its place in its group.
    Equal keys get neighbouring slots in no stated order. All columns stay; one
    named like the slot column is replaced. An empty table stays empty.
    """
    groups = max(LEAST_GROUPS, ceil(rows.count() / ROWS_PER_GROUP))
    key = F.col(f"`{key_column}`")
    # The row travels as one value, so that none of its columns can clash.
    grouped = rows.select(
        F.col(f"`{shard_column}`").alias("shard"),
        F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("group"),
        key.alias("key"),
        F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"),
    )
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("shard", "group").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    # One short row per shard and group.
    offsets = written_table(
        counts.select(F.col("shard").alias("at_shard"), F.col("group").alias("at_group"), before), "slot-offsets"
    )
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("key"))
    same = F.col("shard").eqNullSafe(F.col("at_shard")) & (F.col("group") == F.col("at_group"))
    kept = [F.col("row").getField(name).alias(name) for name in rows.columns if name.lower() != slot_column.lower()]
    return (
        grouped.withColumn("place", place)
        .join(F.broadcast(offsets), same)
        .select(*kept, (F.col("before") + F.col("place") - 1).cast("long").alias(slot_column))
    )


def write_shards(rows: DataFrame, path: str, shard_column: str = "shard") -> None:
    """Write one folder of Parquet files per shard; the path must not exist."""
    rows.write.partitionBy(shard_column).parquet(path)
