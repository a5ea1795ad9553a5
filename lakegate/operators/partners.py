"""Find the few rows that share a key with others, so that only these have to be moved.

In a large table most rows have no copy and most keys occur once.  These operators
move a short hash of each row first and keep one bit for each hash that counts, in a
table of at most ``BITS`` bits that every task can hold.  Rows whose bit is not set
stay where they are.  A set bit only says that a row may count: hashes can share a
bit, so whatever follows has to compare the real values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.session import cut_lineage

BITS = 1 << 27
LONGS = 8
_BLOCK, _LONGS, _HASH = "_block", "_longs", "_hash"


def _bit(key: Column) -> tuple[Column, Column, Column]:
    """Where a hash has its bit: the block, the long in the block, and that long with only this bit set."""
    place = F.pmod(key, F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    return F.shiftright(place, 9), F.pmod(F.shiftright(place, 6), F.lit(LONGS)).cast("int"), bit


def bits_of(keys: DataFrame) -> DataFrame:
    """The table of bits of all hashes in the only column of ``keys``, worked out now."""
    block, place, bit = _bit(F.col(keys.columns[0]))
    longs = [F.coalesce(F.bit_or(F.when(F.col("_place") == i, F.col("_bit"))), F.lit(0).cast("long")) for i in range(LONGS)]
    bits = keys.select(block.alias(_BLOCK), place.alias("_place"), bit.alias("_bit"))
    return cut_lineage(bits.groupBy(_BLOCK).agg(F.array(*longs).alias(_LONGS)))


def split(df: DataFrame, key: Column, bits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose hash ``key`` may be among ``bits``, and those whose hash certainly isn't."""
    block, place, bit = _bit(F.col(_HASH))
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    found = df.withColumn(_HASH, key).withColumn(_BLOCK, block).join(F.broadcast(bits), _BLOCK, "left")
    is_set = F.coalesce(F.get(_LONGS, place).bitwiseAND(bit) != 0, F.lit(False))
    return found.where(is_set).select(*columns), found.where(~is_set).select(*columns)


def split_shared(df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may share the hash ``key`` with another row, and those that are alone with theirs.

    ``df`` is read three times, so it should be a stored table or little more.
    """
    hashes = df.select(key.alias(_HASH)).repartition(_HASH).groupBy(_HASH).agg(F.count(F.lit(1)).alias("n"))
    return split(df, key, bits_of(hashes.where("n > 1").select(_HASH)))
