"""Join and salting helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Keys are hashed into this many buckets to bound the size of a broadcast key set.
KEY_HASH_BUCKETS = 1 << 21


def lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts with potentially skewed keys to a lookup table with few rows per key.

    No join hint is used, because lookup tables grow with the data. Spark broadcasts the table if its
    runtime size allows, and otherwise splits skewed partitions across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Grouping by the join key just before or after
    the join would silently disable that optimization. Adding one bit of the key's hash to the join keys
    gives the join its own partitioning, so it can always be split.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_bit = (xxhash64(*join_keys) < 0).alias("key_bit")
    return (
        facts.select("*", key_bit)
        .join(table.select("*", key_bit), [*join_keys, "key_bit"], how)
        .drop("key_bit")
    )


def join_dimension(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` against a dimension table with one narrow row per key, without sorting the facts.

    Uses a shuffle hash join with the table as the build side, unless Spark expects to broadcast it.
    The facts are streamed, so task memory doesn't depend on their row count or key skew.
    """
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    can_broadcast = (
        estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return lookup(
        facts, table if can_broadcast else table.hint("shuffle_hash"), on, how
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. A later join must drop the false positives."""
    bucket = assign_salt(lit(KEY_HASH_BUCKETS), key)
    key_buckets = keys_df.select(bucket.alias("wanted_slot")).distinct()
    return df.join(broadcast(key_buckets), bucket == col("wanted_slot"), "left_semi")


def salt_bucket_count(group_size: Column, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets for ``group_size`` rows. Only hot keys get more than one."""
    return greatest(ceil(group_size / rows_per_bucket), lit(1)).cast("int")


def assign_salt(num_buckets: Column, *hash_cols: Column | str) -> Column:
    """Return the row's salt bucket, which is deterministic across task retries."""
    return pmod(xxhash64(*hash_cols), num_buckets).cast("int")


def explode_salts(num_buckets: Column) -> Column:
    """Return a generator column that replicates a row once per salt bucket."""
    return explode(sequence(lit(0), num_buckets - 1))
