"""Spaced-seed matching finds exactly the same overlaps as a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from reeltally.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    find_seed_hits,
)
from tests.comparing import assert_rows
from tests.llm.made_up import (
    edge_case_rows,
    make_benchmark_df,
    make_documents_df,
    generate_prose,
)

BENCHMARK_WORDS = [f"word{index}" for index in range(13)]


def min_edit_count(text: str, items: list[str]) -> int | None:
    padded_words = np.array(["-"] * 13 + text.split() + ["-"] * 13)
    edit_counts = []
    for item_words in (np.array(item.split()) for item in items):
        if (size := min(len(item_words), 13)) >= 7:
            substitutions = (
                (
                    sliding_window_view(padded_words, size)[:, None]
                    != sliding_window_view(item_words, size)
                )
                .sum(axis=2)
                .min()
            )
            edit_counts += (
                [int(substitutions)] if substitutions <= 2 * (size == 13) else []
            )
    return min(edit_counts, default=None)


def test_flags_up_to_two_substitutions_but_not_three(spark):
    position_sets = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if n in positions else word
            for n, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in position_sets
    ]
    rows = [
        (n, f"{generate_prose(n, n % 5)} {text} {generate_prose(n, n % 3)}")
        for n, text in enumerate(texts)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)]),
    )
    expected = [
        (n, len(positions) <= 2, len(positions) if len(positions) <= 2 else None)
        for n, positions in enumerate(position_sets)
    ]
    assert_rows(flags_df.select("doc_id", "contaminated", "substitutions"), expected)


def test_overlaps_match_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)
    items = [
        " ".join(rng.choices("abc", k=size))
        for size in (3, 6, 7, 8, 12, 13, 14, 30, 50)
    ]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(400)]
    expected = [(n, min_edit_count(text, items)) for n, text in enumerate(texts)]
    assert {substitutions for _, substitutions in expected} == {None, 0, 1, 2}
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_rows(flags_df.select("doc_id", "substitutions"), expected)


@pytest.mark.parametrize("crowd", [0, 1])
def test_hot_seed_threshold_does_not_change_overlaps(spark, crowd):
    rng = random.Random(1)
    items = [" ".join(rng.choices("abc", k=size)) for size in (7, 8, 12, 13, 16)]
    texts = [
        " ".join(word if rng.random() < 0.85 else "d" for word in item.split())
        for item in items * 8
    ]
    texts += [*items, *(item[2:] for item in items), *(item[:-4] for item in items)]
    input_dfs = make_documents_df(spark, enumerate(texts)), make_benchmark_df(
        spark, [*items, *(f"{item[:-1]}d" for item in items)]
    )
    expected = find_benchmark_overlaps(*input_dfs).collect()
    assert {row.substitutions for row in expected} == {0, 1, 2}
    assert_rows(
        find_benchmark_overlaps(*input_dfs, crowd=crowd), list(map(tuple, expected))
    )


def test_shared_template_does_not_cause_join_explosion(spark):
    size = 600
    template = " ".join(BENCHMARK_WORDS[:7])

    def make_question(question_id: int) -> str:
        return " ".join(
            [template, *(f"part{part}of{question_id}" for part in range(6))]
        )

    rows = [(n, make_question(size + n)) for n in range(size)] + [
        (-1, make_question(17).replace("part3of17", "other"))
    ]
    input_dfs = make_documents_df(spark, rows), make_benchmark_df(
        spark, map(make_question, range(size))
    )
    assert find_seed_hits(*input_dfs, OverlapRule(), crowd=size).count() >= size**2
    assert find_seed_hits(*input_dfs, OverlapRule(), crowd=size - 1).count() < size
    assert_rows(
        find_benchmark_overlaps(*input_dfs).select(
            "doc_id", "item_id", "substitutions"
        ),
        [(-1, 17, 1)],
    )


def test_each_edge_case_row_is_checked_on_its_full_text(spark):
    contaminated_rows = [
        (None, ",\n".join(BENCHMARK_WORDS).upper()),
        (5, f"{generate_prose(9, 40_000)} {' '.join(BENCHMARK_WORDS)}"),
    ]
    docs_df = make_documents_df(spark, edge_case_rows() + contaminated_rows)
    benchmark_df = make_benchmark_df(
        spark, [None, "", "One", *[" ".join(BENCHMARK_WORDS)] * 2]
    )
    flags_df = flag_contaminated(docs_df, benchmark_df)
    assert flags_df.count() == docs_df.count()
    assert_rows(
        flags_df.where("contaminated").select("doc_id", "item_id", "first_word"),
        [(None, 3, 0), (5, 3, 40_000)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), edge_case_rows())


def test_empty_inputs_flag_no_rows(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))


def test_plan_tokenizes_once_without_python_udfs_or_cross_joins(spark, folders, capsys):
    docs_df = spark.read.parquet(f"{folders['small']}/documents.parquet")
    find_benchmark_overlaps(
        docs_df, make_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan
    )
