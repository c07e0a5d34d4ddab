"""Single-pass frequent word (heavy hitter) detection with a fixed number of counters per task."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from reeltally.operators.layout import shuffle_partitions
from reeltally.plans.words import tokenize


def approx_frequent_words(
    df: DataFrame, column: str = "line_text", *, min_share: float = 0.001
) -> DataFrame:
    """Return every word with a relative frequency of at least ``min_share``, and none below half of that.

    A frequent-items sketch with *k* counters has an error below 3.5/*k* of the total word count. The sketch
    is sized to keep that under ``0.25 * min_share``, and results are filtered at ``0.75 * min_share``.
    Partial sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = lit(ceil(16 / min_share))
    max_words = lit(ceil(2 / min_share))
    bucket_id = spark_partition_id() % shuffle_partitions(df)
    buckets = tokenize(df, column).withColumn("branch", bucket_id).groupBy("branch")
    buckets = buckets.agg(
        call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("total_words"),
    )
    merged = buckets.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total_words").alias("total_words"),
    )
    top_k = merged.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), max_words)),
        "total_words",
    )
    frequent = top_k.filter(col("count") >= col("total_words") * (0.75 * min_share))
    return frequent.toDF("word", "approx_count", "total_words")
