"""Shared helpers for corpus operators: reading, identifying, holding out and removing documents.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators select these two before adding
columns, so other column names cannot collide. Null text is treated as empty. Ids may be null or duplicated,
so results are joined back to documents on a composite key of the id and a hash of the text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from reeltally.scratch import materialize
from reeltally.sources.tables import table_path

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]

# Broadcast up to this many document keys (16 bytes each); larger sets use a shuffle join.
MAX_BROADCAST_DOCUMENTS = 500_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with null mapped to an empty string and invalid UTF-8 to the replacement character."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless the session already sets a limit.

    The default is 64 MB. Buffers of that size aren't pooled, and the worker idles while one fills.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_texts(
    documents: DataFrame, func: Callable, schema: str, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches of ``keys`` (default ``doc_id``) and :func:`sanitized_text`."""
    limit_arrow_batches(documents.sparkSession)
    return documents.select(*(keys or [document_id()]), sanitized_text()).mapInArrow(
        func, schema
    )


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY_COLUMNS``."""
    return [document_id(), xxhash64("text").alias("text_hash")]


def dedup_priority() -> Column:
    """Return the sort key that decides which duplicate to keep: smallest id first, nulls last, ties broken by hash."""
    return struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY_COLUMNS)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _join_on_document_key(
    documents: DataFrame, keys_df: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    condition = documents["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        xxhash64(documents["text"]) == keys_df["text_hash"]
    )
    return documents.join(
        broadcast(keys_df) if keys_df.count() <= max_broadcast else keys_df,
        condition,
        how,
    )


def exclude_documents(
    documents: DataFrame,
    excluded: DataFrame,
    max_broadcast: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Remove the documents whose key is in ``excluded``. No text is shuffled if the keys can be broadcast."""
    excluded_keys = materialize(
        excluded.select(DOCUMENT_KEY_COLUMNS).distinct(), "dropped"
    )
    return _join_on_document_key(documents, excluded_keys, "left_anti", max_broadcast)


def select_kept_documents(
    documents: DataFrame,
    dedup_results: DataFrame,
    max_broadcast: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Return the documents flagged ``kept``, deduplicated on id and text. ``dedup_results`` must cover every row."""
    key_counts = dedup_results.groupBy(*DOCUMENT_KEY_COLUMNS, "kept").count()
    dropped_or_duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1"), "dropped"
    )
    unique_documents = _join_on_document_key(
        documents, dropped_or_duplicate_keys, "left_anti", max_broadcast
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_documents
    return unique_documents.union(
        _join_on_document_key(
            documents, duplicate_keys, "left_semi", max_broadcast
        ).dropDuplicates(["doc_id", "text"])
    )
