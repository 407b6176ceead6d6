"""Finding repeated rows of a wide table without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = "_repeats"


def marked_repeats(rows: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` with a column ``_repeats``: true for every row that occurs more than once, and for few others.

    Only a hash of each row is shuffled.  The hashes found twice reach all tasks as a bit map of
    at most ``bits`` bits, so ``rows`` stay where they are read.  Rows marked true still have to
    be compared whole; one marked false is certainly alone.
    """
    row_hash = F.xxhash64(*rows.columns)
    word = F.shiftright(F.pmod("_hash", F.lit(bits)), 6).alias("_word")
    bit = F.expr("shiftleft(1L, cast(pmod(_hash, 64L) as int))")
    twice = rows.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    words = twice.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_hash", row_hash).withColumn("_word", word).join(F.broadcast(words), "_word", "left")
            .select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias(REPEATS)))
