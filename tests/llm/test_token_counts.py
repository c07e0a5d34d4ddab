"""Incrementally updated token counts match a full re-tokenization of the edited text."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, concat, lit

from reeltally.llm.token_counts import (
    LEAF_SIZE,
    CountTree,
    apply_edits,
    count_tokens,
    regex_edits,
)
from tests.comparing import assert_rows
from tests.llm.made_up import (
    edge_case_rows,
    make_documents_df,
    reference_token_ids,
    generate_prose,
)

EDITS_TYPE = pa.list_(
    pa.struct({"keep": pa.int64(), "remove": pa.int64(), "insert": pa.string()})
)


def run_edits(spark, counts_table: pa.Table, edits: list) -> pa.Table:
    df = spark.createDataFrame(
        counts_table.append_column("edits", pa.array(edits, EDITS_TYPE))
    )
    return apply_edits(df, col("edits")).toArrow().sort_by("doc_id")


def edited_by_hand(text: str, edits: list[tuple]) -> str:
    result = ""
    for keep, remove, insert in edits:
        result = result + text[:keep] + insert
        text = text[keep + remove :]
    return result + text


def test_edge_case_token_counts_before_and_after_replacements(spark):
    counts_df = count_tokens(make_documents_df(spark, edge_case_rows()))
    result_df = apply_edits(
        counts_df,
        regex_edits(col("text"), "a|\n", lambda match: concat(match, lit(" '"))),
    )
    expected = [
        (
            doc_id,
            edited_text,
            len(reference_token_ids(text)),
            len(reference_token_ids(edited_text)),
        )
        for doc_id, text in edge_case_rows()
        for edited_text in [(text or "").replace("a", "a '").replace("\n", "\n '")]
    ]
    assert_rows(
        result_df.select("doc_id", "text", "n_tokens_before", "n_tokens"), expected
    )


def test_leaf_counts_stay_correct_after_successive_random_edits(spark):
    rng = random.Random(0)
    inserts = [
        "",
        "",
        " ",
        "  ",
        "\n",
        "'",
        "s",
        "'ll",
        "é",
        "\u00a0",
        "12",
        "!",
        "\U0001f3ac",
        generate_prose(0, 200),
    ]
    counts_table = (
        count_tokens(
            make_documents_df(
                spark, [(n, generate_prose(n, n * 2)) for n in range(150)]
            )
        )
        .toArrow()
        .sort_by("doc_id")
    )
    for _ in range(5):
        edits = [
            [
                (
                    rng.choice([0, 1, rng.randrange(200)]),
                    rng.choice([0, 1, 3, 150]),
                    rng.choice(inserts),
                )
                for _ in edit_indices
            ]
            for edit_indices in (
                range(rng.randrange(12)) for _ in range(len(counts_table))
            )
        ]
        expected = list(map(edited_by_hand, counts_table["text"].to_pylist(), edits))
        counts_table = run_edits(spark, counts_table, edits)
        assert counts_table["text"].to_pylist() == expected
        assert counts_table["n_tokens"].to_pylist() == [
            len(reference_token_ids(text)) for text in expected
        ]
    for text, serialized_tree in zip(expected, counts_table["tree"].to_pylist()):
        tree = CountTree.load(serialized_tree)
        leaf_sizes, token_counts = tree.nodes[tree.width :].T
        assert [
            len(reference_token_ids(text[end - size : end]))
            for size, end in zip(leaf_sizes, np.cumsum(leaf_sizes))
        ] == list(token_counts)


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    counts_table = count_tokens(
        make_documents_df(spark, [(1, generate_prose(1, 50_000))])
    ).toArrow()
    (row,) = run_edits(spark, counts_table, [[(100_000, 2, "new words")]]).to_pylist()
    assert row["n_tokens"] == len(reference_token_ids(row["text"]))
    assert 0 < row["reencoded_chars"] < 2 * LEAF_SIZE * 12


def test_handles_null_negative_and_out_of_range_edits(spark):
    counts_table = count_tokens(
        make_documents_df(spark, [(n, "one two") for n in range(5)])
    ).toArrow()
    result = run_edits(
        spark,
        counts_table,
        [
            None,
            [None],
            [(-4, None, "a ")],
            [(3, 2**62, None)],
            [(2**62, 9, "!"), (1, 1, "?")],
        ],
    )
    assert result["text"].to_pylist() == [
        "one two",
        "one two",
        "a one two",
        "one",
        "one two!?",
    ]
    assert result["n_tokens"].to_pylist() == [2, 2, 3, 1, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(count_tokens(make_documents_df(spark, [])), lit(None)).count() == 0
    )
