"""Distributed lookups that route hashes to their shards, for hash arrays too large to memory-map on one machine.

Texts are written in blocks of bounded size. Each block deduplicates its lookup requests, so even a hot key is
sent to its shard only once per block. The task that owns a shard opens it once and serves all its requests,
and a second shuffle cogroups the responses with their block.

Requests and responses are many times larger than the texts. The blocks are therefore processed in subsets
(*waves*), and a wave's shuffle files are deleted as soon as its results are written.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from reeltally import filesystem
from reeltally.llm.batches import to_list_array, rebatch_by_text_size
from reeltally.llm.corpus import map_texts
from reeltally.llm.hash_arrays import HashArrays
from reeltally.operators.joins import assign_salt
from reeltally.operators.layout import repartition_by_chunk
from reeltally.scratch import (
    eager_shuffle_cleanup,
    temporary_folder,
    create_work_folder,
)

# A task holds all of a block's responses in memory, and they are about 20 times the size of its text.
BLOCK_BYTES = 2 << 20

# Cap the number of waves because each one opens all shards. Fewer are used if cores would otherwise be idle.
MAX_WAVES = 64

BLOCK_SCHEMA = "documents array<struct<doc_id: bigint, text: string>>"
REQUEST_SCHEMA = "block bigint, table tinyint, hash bigint, shard int"
RESPONSE_SCHEMA = "block bigint, table tinyint, hash bigint, row array<double>"


class LookupResults:
    """Rows fetched from one table for one block, with the same lookup interface as the table."""

    def __init__(self, responses: pa.Table):
        hashes = responses["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._rows = (
            pc.list_flatten(responses["row"]).to_numpy().reshape(len(hashes), -1)[order]
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash. Every hash must have been requested."""
        return self._rows[np.searchsorted(self._hashes, hashes)]


def _write_blocks(documents: DataFrame, path: str) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "documents": to_list_array(
                        np.array([0, len(batch)]), batch.to_struct_array()
                    )
                }
            )

    blocks = map_texts(documents, pack_blocks, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = blocks.withColumn("turn", assign_salt(lit(MAX_WAVES), "block"))
    blocks.write.partitionBy("turn").parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(
        filesystem.escape_glob(path)
    )


def _unpack_documents(documents: pa.ListScalar) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(documents.values)


def map_with_lookups(
    documents: DataFrame,
    tables: list[HashArrays],
    get_hashes: Callable[[pa.RecordBatch], list[np.ndarray]],
    process_batch: Callable[[pa.RecordBatch, list[LookupResults]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``process_batch`` on ``doc_id`` and ``text`` batches, with per-table lookup results for ``get_hashes``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            for table_id, hashes in enumerate(
                map(np.unique, get_hashes(_unpack_documents(block["documents"])))
            ):
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"], len(hashes)),
                        "table": np.full(len(hashes), table_id, np.int8),
                        "hash": hashes.view(np.int64),
                        "shard": (hashes % tables[table_id].shards).astype(np.int32),
                    }
                )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_id, table in enumerate(tables):
                requests = batch.filter(
                    pc.equal(batch["table"], table_id)
                ).drop_columns("shard")
                rows = table.look_up(
                    requests["hash"].to_numpy().view(np.uint64)
                ).astype(np.float64)
                yield requests.append_column(
                    "row",
                    to_list_array(
                        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
                    ),
                )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookups = [
            LookupResults(responses.filter(pc.equal(responses["table"], table_id)))
            for table_id in range(len(tables))
        ]
        return pa.table(
            process_batch(_unpack_documents(block["documents"][0]), lookups)
        )

    def process_wave(blocks: DataFrame) -> DataFrame:
        requests = repartition_by_chunk(
            blocks.mapInArrow(build_requests, REQUEST_SCHEMA),
            "shard",
            max(table.shards for table in tables),
        )
        responses = (
            requests.sortWithinPartitions("shard")
            .mapInArrow(serve_requests, RESPONSE_SCHEMA)
            .groupBy("block")
        )
        return (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )

    spark = documents.sparkSession
    results_folder = create_work_folder(spark, "results")
    with temporary_folder(spark, "blocks") as blocks_folder, eager_shuffle_cleanup(
        spark
    ):
        staged_blocks = _write_blocks(documents, f"{blocks_folder}/rows")
        num_waves = min(
            max(ceil(staged_blocks.count() / spark.sparkContext.defaultParallelism), 1),
            MAX_WAVES,
        )
        for wave in range(num_waves):
            process_wave(
                staged_blocks.filter(col("turn") % num_waves == wave).drop("turn")
            ).write.parquet(f"{results_folder}/{wave}")
    return spark.read.schema(schema).parquet(
        filesystem.escape_glob(results_folder), recursiveFileLookup=True
    )
