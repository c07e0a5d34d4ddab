"""Each pipeline stage filters out exactly the documents it targets."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from corpus_pipeline import STAGES, run
from reeltally.llm.corpus import document_key, select_kept_documents
from reeltally.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.made_up import (
    arrow_documents,
    edge_case_rows,
    make_benchmark_df,
    make_documents_df,
    make_labels_df,
    reference_token_ids,
    generate_prose,
)


def write_folder(
    spark, data_dir: Path, rows: list, labels: list, benchmark_items: list
) -> str:
    pq.write_table(arrow_documents(rows), data_dir / "documents.parquet")
    pq.write_table(make_labels_df(spark, labels).toArrow(), data_dir / "labels.parquet")
    pq.write_table(
        make_benchmark_df(spark, benchmark_items).toArrow(),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_rows = [(n, generate_prose(n, 300 + 40 * n)) for n in range(40)]
    benchmark_item = generate_prose(999, 30)
    bad_rows_by_stage = [
        [(100 + n, f"{generate_prose(n, 2)} " * 200) for n in range(10)],
        [(200, clean_rows[0][1].replace("\n", " ")), clean_rows[1]],
        [(300, f"{clean_rows[39][1]} more")],
        [
            (
                400,
                f"{generate_prose(400, 500)} {benchmark_item} {generate_prose(401, 500)}",
            )
        ],
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean_rows + bad_rows_by_stage[0]
    ]
    data_dir = write_folder(
        spark, tmp_path, sum(bad_rows_by_stage, clean_rows), labels, [benchmark_item]
    )
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_number, (_, stage) in enumerate(STAGES[:-1], 1):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema == source_df.schema
        assert_rows(
            docs_df.select("doc_id", "text"),
            sum(bad_rows_by_stage[stage_number:], clean_rows),
        )
    token_counts_df = run(spark, data_dir).groupBy("doc_id").agg(F.sum("length"))
    assert_rows(
        token_counts_df,
        [(doc_id, len(reference_token_ids(text)) + 1) for doc_id, text in clean_rows],
    )


def test_edge_case_rows_are_output_without_duplicates(spark, tmp_path):
    packed_df = run(
        spark, write_folder(spark, tmp_path, edge_case_rows(), [(None, None)], [None])
    )
    expected_ids = [1, None, 4, 5, 5, 6, 7, 8, 9, -(2**63)]
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, write_folder(spark, tmp_path, [], [], [])).count() == 0


@pytest.mark.parametrize(
    ("max_broadcast", "join"), [(9, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_dropped_document_keys_are_broadcast_only_within_limit(
    spark, configure, capsys, max_broadcast, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = make_documents_df(
        spark, [(1, "stays"), (1, "stays"), (1, "goes"), (None, "stays"), (None, None)]
    )
    filtered_df = select_kept_documents(
        docs_df,
        docs_df.select(*document_key(), expr("text <=> 'stays' AS kept")),
        max_broadcast,
    )
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert_rows(filtered_df.select("doc_id", "text"), [(1, "stays"), (None, "stays")])
