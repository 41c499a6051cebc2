"""Dropping rows without a partner before a join, by a bitmap of the other side's keys.

A set of keys too large to send to every task still fits as a few bits per
key.  Each key sets the bit its hash names; a row whose bit is not set has no
partner.  Rows that share a bit by chance stay and are dropped by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.profile import not_null
from evenkeel.session import DEFAULT_BROADCAST_BYTES

#: Bits of one row of a bitmap, as Spark's bitmap functions cut them.
_BITS_PER_ROW = 8 * 4096


def _bit(keys: list[str], bits: int) -> Column:
    """The number of a key's bit, from 0."""
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def key_bitmap(df: DataFrame, keys: list[str], bits: int) -> DataFrame:
    """``bucket`` and ``bitmap``: the keys of ``df`` as ``bits`` bits in rows of 4,096 bytes."""
    bit = _bit(keys, bits)
    place = df.where(not_null(keys)).select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    return place.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bitmap"))


def drop_rows_without_partner(
    df: DataFrame, other: DataFrame, on: str | list[str], bits_per_key: int = 16, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """The rows of ``df`` whose key may occur in ``other``; every row that has a partner stays.

    About one in ``bits_per_key`` rows without a partner stays, too.  The
    bitmap is sent to every task and never exceeds ``max_bytes``: for more
    keys it has fewer bits for each, and drops fewer rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n_keys = other.select(*keys).agg(F.approx_count_distinct(F.struct(*keys))).first()[0]
    rows = max(1, min(-(-n_keys * bits_per_key // _BITS_PER_ROW), max_bytes * 8 // _BITS_PER_ROW))
    bits = rows * _BITS_PER_ROW
    bitmap = key_bitmap(other, keys, bits).withColumnsRenamed({"bucket": "__bucket", "bitmap": "__bitmap"})
    bit = _bit(keys, bits)
    position = F.bitmap_bit_position(bit)
    placed = df.where(not_null(keys)).withColumns({"__at": F.bitmap_bucket_number(bit), "__position": position})
    # The number of rows is bounded above, so its size is.
    found = placed.join(F.broadcast(bitmap), F.col("__at") == F.col("__bucket"))
    byte = F.conv(F.hex(F.substring("__bitmap", (F.col("__position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (F.col("__position") % 8).cast("int"))) != 0
    return found.where(is_set).select(*df.columns)
