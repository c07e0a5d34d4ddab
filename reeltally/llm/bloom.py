"""A Bloom filter made of built-in functions, to pick a few rows of a corpus without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
)

# The filter is broadcast, and has at most two to this power rows of 64 bits.
FILTER_BITS = 22


def flag_bloom_matches(rows: DataFrame, wanted: DataFrame, hashed: str) -> DataFrame:
    """Add ``maybe``: true for every row whose 64-bit hash, in the column ``hashed``, is also in ``wanted``.

    It is true for few other rows: one in fifty with 20 million wanted hashes, and ever more beyond that.
    """
    row = shiftrightunsigned(hashed, 64 - FILTER_BITS)
    bits = expr(
        f"shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(shiftright({hashed}, 6) & 63))"
    )
    bloom = wanted.groupBy(row.alias("filter_row")).agg(
        bit_or(bits).alias("filter_bits")
    )
    maybe = bitwise_not("filter_bits").bitwiseAND(bits).eqNullSafe(0).alias("maybe")
    return rows.join(broadcast(bloom), row == col("filter_row"), "left").select(
        *rows.columns, maybe
    )
