"""Exact deduplication using an extendible hash index on shared storage and only built-in Spark functions.

A text's *key* is a 64-bit hash. The index is a folder containing two Parquet tables:

- ``directory`` maps the leading bits of a key to a bucket. An oversized bucket is split on one more bit, and
  the directory doubles whenever a split exceeds its global depth.
- ``buckets`` is partitioned by bucket and has one entry per distinct text. Texts that share a key but differ
  in their bytes form a collision chain, numbered by ``link``.

Each bucket covers a key range and is processed by a single task, which sorts its rows by key and compares the
bytes, so a hash collision never merges different texts. A text with a unique key needs no comparison, so only
its hashes are shuffled, barring Bloom filter false positives. Duplicates of hot keys, which would skew their
bucket's task, are pre-aggregated on the map side.
"""

from functools import reduce
from math import ceil, log2
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from reeltally.filesystem import escape_glob
from reeltally.llm.bloom import flag_bloom_matches
from reeltally.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_kept_documents,
    dedup_priority,
)
from reeltally.operators.joins import lookup
from reeltally.scratch import materialize, create_work_folder

# The directory is broadcast, so its global depth is capped. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20

# Cap the number of hot keys to bound the size of their broadcast.
MAX_HOT_KEYS = 1 << 18

# Per-row overhead in bytes, excluding the text.
ROW_BYTES = 64

INDEX_ENTRY_SCHEMA = (
    "key bigint, link int, text string, digest binary, "
    "keeper struct<no_id: boolean, doc_id: bigint, text_hash: bigint>, group_size bigint, bucket int"
)


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space. Most texts skip the slow regex."""
    single_line = replace(coalesce(col("text"), lit("")), lit("\n"), lit(" "))
    needs_regex = reduce(
        or_,
        (single_line.contains(space) for space in ("  ", "\t", "\r", "\x0b", "\x0c")),
    )
    return when(
        needs_regex, regexp_replace(single_line, r"\s(?:\s+|(?<! ))", " ")
    ).otherwise(single_line)


def _leading_bits(num_bits: int) -> Column:
    return (
        shiftrightunsigned("key", 64 - num_bits)
        if num_bits
        else col("key").bitwiseAND(0)
    )


class Directory:
    """An extendible hash directory that maps a key's leading ``global_depth`` bits to its bucket's local depth."""

    def __init__(self, local_depths: list[int]):
        self.local_depths = local_depths

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Directory":
        """Load the directory of a saved index."""
        slots = spark.read.parquet(escape_glob(f"{folder}/directory")).orderBy("slot")
        return cls([slot.local_depth for slot in slots.select("local_depth").collect()])

    @property
    def global_depth(self) -> int:
        """The number of leading key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def split(self, depth: int, prefix: int) -> None:
        """Split the bucket for keys whose first ``depth`` bits equal ``prefix``, unless it is already split."""
        if depth == self.global_depth:
            self.local_depths = [
                local_depth for local_depth in self.local_depths for _ in range(2)
            ]
        num_slots = 1 << (self.global_depth - depth)
        if self.local_depths[prefix * num_slots] == depth:
            self.local_depths[prefix * num_slots : (prefix + 1) * num_slots] = [
                depth + 1
            ] * num_slots

    def buckets(self) -> list[int]:
        """Return the bucket id of each slot, numbered from 0 in key order."""
        bucket_ids = []
        while len(bucket_ids) < len(self.local_depths):
            num_slots = 1 << (self.global_depth - self.local_depths[len(bucket_ids)])
            bucket_ids += [bucket_ids[-1] + 1 if bucket_ids else 0] * num_slots
        return bucket_ids

    def write(self, spark: SparkSession, folder: str) -> DataFrame:
        """Write the directory and return it as a DataFrame of ``slot``, ``local_depth`` and ``bucket``."""
        columns = [
            F.split(lit(",".join(map(str, values))), ",").cast("array<int>").alias(name)
            for name, values in (
                ("local_depth", self.local_depths),
                ("bucket", self.buckets()),
            )
        ]
        slots = spark.range(1, numPartitions=1).select(posexplode(arrays_zip(*columns)))
        table = slots.select(col("pos").cast("bigint").alias("slot"), "col.*")
        table.write.parquet(f"{folder}/directory")
        return spark.read.schema(table.schema).parquet(
            escape_glob(f"{folder}/directory")
        )


def read_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of a saved index using ``INDEX_ENTRY_SCHEMA``."""
    return spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
        escape_glob(f"{folder}/buckets")
    )


def _split_oversized_buckets(
    directory: Directory, key_sizes: DataFrame, total_bytes: int, capacity: int
) -> None:
    """Split multi-key buckets that exceed ``capacity``. A single job computes the key range sizes at all depths."""
    max_depth = min(ceil(log2(max(total_bytes / capacity, 1))) + 4, MAX_DEPTH)
    size_aggs = [F.sum(name).alias(name) for name in ("stored", "keys")]
    leaf_sizes = (
        key_sizes.withColumn("keys", lit(1))
        .groupBy(_leading_bits(max_depth).alias("cell"))
        .agg(*size_aggs)
    )
    prefixes = array(
        *(shiftright("cell", max_depth - depth) for depth in range(max_depth))
    )
    key_ranges = leaf_sizes.select(
        "*", posexplode(prefixes).alias("depth", "prefix")
    ).groupBy("depth", "prefix")
    oversized = key_ranges.agg(*size_aggs).filter(
        (col("stored") > capacity) & (col("keys") > 1)
    )
    for depth, prefix in sorted(oversized.select("depth", "prefix").collect()):
        directory.split(depth, prefix)


def _with_dedup_keys(keyed_documents: DataFrame, key_bits: int) -> DataFrame:
    key = xxhash64("text").bitwiseAND(lit(-1 << (64 - key_bits)).cast("bigint"))
    normalized = keyed_documents.select(
        *DOCUMENT_KEY_COLUMNS, normalized_text().alias("text")
    )
    return normalized.withColumns({"key": key, "digest": unhex(sha2("text", 256))})


def _estimate_row_size() -> Column:
    return (octet_length("text").cast("bigint") + ROW_BYTES).alias("size")


def _attach_texts_for_duplicate_keys(
    fingerprints: DataFrame,
    keyed_documents: DataFrame,
    duplicate_keys: DataFrame,
    key_bits: int,
) -> DataFrame:
    """Return every row once, with ``text`` populated for duplicate keys and Bloom filter false positives."""
    candidate_hashes = materialize(
        lookup(fingerprints, duplicate_keys, "key", "left_semi")
        .select("text_hash")
        .distinct(),
        "contested",
    )
    candidates = _with_dedup_keys(
        flag_bloom_matches(keyed_documents, candidate_hashes, "text_hash").filter(
            "maybe"
        ),
        key_bits,
    )
    singletons = flag_bloom_matches(fingerprints, candidate_hashes, "text_hash").filter(
        "NOT maybe"
    )
    return candidates.unionByName(singletons, allowMissingColumns=True)


def _keeper_priority(is_new: bool, keeper: Column) -> Column:
    return struct(lit(is_new).alias("is_new"), keeper.alias("keeper")).alias("claim")


def _build_new_entries(df: DataFrame) -> DataFrame:
    return df.select(
        "key",
        "text",
        "digest",
        _keeper_priority(True, dedup_priority()),
        lit(1).cast("bigint").alias("group_size"),
    )


def _read_existing_entries(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_index_entries(spark, folder)
    if not entries.filter("text IS NULL").isEmpty():
        raise ValueError(f"the index in {folder} was built without store_texts")
    return entries.select(
        "key", "text", "digest", _keeper_priority(False, col("keeper")), "group_size"
    )


def _merge_duplicates(entries: DataFrame, *group_cols: str) -> DataFrame:
    aggs = [F.min("claim").alias("claim"), F.sum("group_size").alias("group_size")]
    return entries.groupBy(*group_cols, "key", "text", "digest").agg(*aggs)


def _preaggregate_hot_keys(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Merge each duplicate group with a hot key into one row. This costs an extra scan only if there are hot keys."""
    if hot_keys.isEmpty():
        return entries
    flagged = entries.join(
        broadcast(hot_keys.select("key", lit(True).alias("hot"))), "key", "left"
    )
    return (
        flagged.filter("hot IS NULL")
        .drop("hot")
        .unionByName(_merge_duplicates(flagged.filter("hot")))
    )


def _write_buckets(
    entries: DataFrame, directory: Directory, folder: str, store_texts: bool
) -> None:
    slots = broadcast(directory.write(entries.sparkSession, folder))
    with_bucket = entries.join(
        slots, _leading_bits(directory.global_depth) == slots["slot"]
    )
    partitioned = with_bucket.repartitionById(directory.buckets()[-1] + 1, "bucket")
    index_entries = _merge_duplicates(partitioned, "bucket").select(
        "key",
        row_number()
        .over(Window.partitionBy("bucket", "key").orderBy("text"))
        .alias("link"),
        when(lit(store_texts), col("text")).alias("text"),
        "digest",
        "claim.keeper",
        "group_size",
        "bucket",
    )
    index_entries.write.partitionBy("bucket").parquet(
        f"{folder}/buckets", compression="zstd"
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    folder: str | None = None,
    store_texts: bool = False,
    earlier_index: str | None = None,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.

    Texts are compared after :func:`normalized_text`; null is treated as empty. Each duplicate group keeps its
    smallest id, or a null id if it has no other. Rows with the same id and text get the same result.
    Other columns are ignored, and empty input returns no rows.

    The index is written to ``folder`` (a work folder by default) in buckets of up to ``bucket_bytes`` of text. With
    ``store_texts`` it includes all texts and can be passed to a later call as ``earlier_index``, whose documents
    take priority over new ones. Reducing ``key_bits`` only lengthens the collision chains; ``earlier_index`` must
    have been built with the same value.
    """
    spark = documents.sparkSession
    folder = folder or create_work_folder(spark, "exact-index")
    keyed_documents = documents.select(*document_key(), "text")
    fingerprints = materialize(
        _with_dedup_keys(keyed_documents, key_bits).select(
            *DOCUMENT_KEY_COLUMNS, "key", "digest", _estimate_row_size()
        ),
        "keys",
    )
    row_sizes = fingerprints.select("key", "size")
    directory = Directory([0])
    if earlier_index:
        existing_entries = _read_existing_entries(spark, earlier_index)
        directory = Directory.read(spark, earlier_index)
        row_sizes = row_sizes.union(
            existing_entries.select("key", _estimate_row_size())
        )

    size_aggs = F.max("size").alias("stored"), (F.sum("size") - F.max("size")).alias(
        "surplus"
    )
    key_sizes = materialize(row_sizes.groupBy("key").agg(*size_aggs), "loads")
    stored_bytes, duplicate_bytes = (
        total or 0 for total in key_sizes.agg(F.sum("stored"), F.sum("surplus")).first()
    )
    capacity = min(
        bucket_bytes, stored_bytes // spark.sparkContext.defaultParallelism + 1
    )
    _split_oversized_buckets(directory, key_sizes, stored_bytes, capacity)

    if store_texts:
        new_entries = _build_new_entries(_with_dedup_keys(keyed_documents, key_bits))
    else:
        new_entries = _build_new_entries(
            _attach_texts_for_duplicate_keys(
                fingerprints, keyed_documents, key_sizes.filter("surplus > 0"), key_bits
            )
        )
    hot_keys = key_sizes.filter(
        col("surplus") > max(capacity // 4, duplicate_bytes // MAX_HOT_KEYS)
    )
    _write_buckets(
        _preaggregate_hot_keys(
            new_entries.union(existing_entries) if earlier_index else new_entries,
            hot_keys,
        ),
        directory,
        folder,
        store_texts,
    )

    index_entries = read_index_entries(spark, folder).select(
        "key", "digest", "keeper", "group_size"
    )
    return lookup(fingerprints, index_entries, ["key", "digest"]).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (dedup_priority() == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per distinct text, with all its columns. ``options`` are passed to :func:`find_exact_duplicates`."""
    return select_kept_documents(documents, find_exact_duplicates(documents, **options))
