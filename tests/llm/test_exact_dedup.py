"""The hash index identifies exact duplicates correctly despite key collisions and bucket splits."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, substring

from reeltally.llm import __main__ as command_line
from reeltally.llm import queries
from reeltally.llm.exact_dedup import (
    ROW_BYTES,
    Directory,
    drop_exact_duplicates,
    find_exact_duplicates,
    read_index_entries,
)
from reeltally.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.made_up import edge_case_rows, make_documents_df, generate_prose

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("key_bits", [64, 3])
def test_groups_match_brute_force_with_hash_collisions_and_skew(
    spark, tmp_path, key_bits
):
    whitespace_variants = [
        "a b",
        "a\nb",
        "a \t\r\n b",
        " a b",
        "a b ",
        "a\u00a0b",
        "A b",
        "a\x0b\x0cb",
        "a\x1cb",
    ]
    texts = [
        *whitespace_variants,
        *(generate_prose(n % 40, 20) for n in range(100)),
        *[generate_prose(7, 100)] * 300,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), folder=str(tmp_path), key_bits=key_bits
    )
    assert_rows(result_df.select(COLUMNS), brute_force_dedup(rows))
    assert read_index_entries(spark, str(tmp_path)).filter("link > 1").isEmpty() == (
        key_bits == 64
    )
    with pytest.raises(ValueError, match="store_texts"):
        find_exact_duplicates(make_documents_df(spark, []), earlier_index=str(tmp_path))


def test_directory_doubles_only_when_bucket_at_global_depth_splits():
    directory = Directory([0])
    for depth, prefix, local_depths, buckets in [
        (0, 0, [1, 1], [0, 1]),
        (1, 1, [1, 1, 2, 2], [0, 0, 1, 2]),
        (1, 1, [1, 1, 2, 2], [0, 0, 1, 2]),
        (1, 0, [2, 2, 2, 2], [0, 1, 2, 3]),
        (2, 1, [2, 2, 3, 3, 2, 2, 2, 2], [0, 0, 1, 2, 3, 3, 4, 4]),
    ]:
        directory.split(depth, prefix)
        assert (directory.local_depths, directory.buckets()) == (local_depths, buckets)


def test_incremental_dedup_splits_buckets_and_keeps_existing_documents(spark, tmp_path):
    initial_path = f"{tmp_path}/first"
    updated_path = f"{tmp_path}/second"
    find_exact_duplicates(
        make_documents_df(
            spark, [(1_000 + n, generate_prose(n, 10)) for n in range(50)]
        ),
        folder=initial_path,
        store_texts=True,
    )
    new_docs_df = make_documents_df(
        spark, [(n, generate_prose(n, 10)) for n in range(400)]
    )
    result_df = find_exact_duplicates(
        new_docs_df,
        folder=updated_path,
        store_texts=True,
        earlier_index=initial_path,
        bucket_bytes=2_500,
    )
    expected = [
        (n, 1_000 + n, 2, False) if n < 50 else (n, n, 1, True) for n in range(400)
    ]
    assert_rows(result_df.select(COLUMNS[:4]), expected)
    assert (
        Directory.read(spark, updated_path).global_depth
        > Directory.read(spark, initial_path).global_depth
    )
    bucket_sizes_df = (
        read_index_entries(spark, updated_path)
        .groupBy("bucket")
        .agg(F.sum(octet_length("text") + ROW_BYTES))
    )
    assert max(size for _, size in bucket_sizes_df.collect()) <= 2_500


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a\nb"),
        (1, "c"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
        (3, None),
        (4, ""),
    ]
    deduped_df = drop_exact_duplicates(make_documents_df(spark, rows))
    assert deduped_df.columns == make_documents_df(spark, []).columns
    assert_rows(
        deduped_df.select("doc_id", substring("text", 1, 1)),
        [(1, "a"), (1, "c"), (None, "d"), (3, None)],
    )


@pytest.mark.parametrize("folder", ["medium", "empty"])
def test_query_matches_reference_sql(spark, folders, folder):
    assert_matches_sql(
        queries.exact_copies(spark, folders[folder]),
        EXACT_DUPLICATES_SQL,
        folders[folder],
    )


def test_cli_writes_query_result(spark, folders, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["exact-copies", "--data", folders["small"], "--output", f"{tmp_path}/copies"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copies"), EXACT_DUPLICATES_SQL, folders["small"]
    )
