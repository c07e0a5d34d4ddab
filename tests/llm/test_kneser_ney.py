"""The distributed Kneser-Ney model produces the same probabilities as a pure-Python reference implementation."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import hash_arrays, ngram_counts, routed_lookups
from reeltally.llm.batches import sort_hashes
from reeltally.llm.hash_arrays import HashArrays, write_shard
from reeltally.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    score_texts,
    train_language_model,
)
from reeltally.llm.ngram_counts import Counts, from_blocks, to_blocks
from tests.comparing import assert_rows, rows_of
from tests.llm.made_up import edge_case_rows, make_documents_df, generate_prose
from tests.measuring import leaving_no_shuffles

START, END = " start", " end"


def tokens(text: str | None) -> list[str]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [START] * (order - 1) + tokens(text)
    return list(zip(*(padded[offset:] for offset in range(order))))


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.words = Counter(token for text in texts for token in tokens(text))
        self.kept = {}
        self.freed = defaultdict(float)
        self.totals = Counter()
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for _ in range(order):
            n, discounts = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
            for ngram, count in counts.items():
                discount = (discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS)[
                    min(count, 3) - 1
                ]
                self.kept[ngram] = count - discount
                self.freed[ngram[:-1]] += discount
                self.totals[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.chance(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 1 << 20), (2, 1 << 20), (3, 20_000), (5, 1 << 20)]
)
def test_scores_match_reference_model_on_edge_case_rows(
    spark, tmp_path, order, shard_bytes
):
    train_rows = [
        *edge_case_rows(),
        *((100 + n, generate_prose(n % 50, 30 + n)) for n in range(120)),
    ]
    eval_rows = [
        *train_rows,
        (10, generate_prose(777, 500)),
        (11, generate_prose(1, 50, "bb")),
    ]
    train_language_model(
        make_documents_df(spark, train_rows),
        order=order,
        folder=str(tmp_path),
        shard_bytes=shard_bytes,
    )
    model = load_language_model(spark, str(tmp_path))
    reference = ReferenceModel([text for _, text in train_rows], order)
    assert model.tokens == reference.words.total()
    assert order != 3 or FALLBACK_DISCOUNTS not in model.discounts
    context = ngrams(train_rows[-1][1], order)[5][:-1]
    assert sum(
        reference.chance((*context, word)) for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)

    expected = []
    smoothed_total = model.tokens + 0.1 * (len(reference.words) + 1)
    for doc_id, text in eval_rows:
        counts = [reference.words[token] for token in tokens(text)]
        unigram_log_prob = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        log_prob = math.fsum(
            math.log10(reference.chance(ngram)) for ngram in ngrams(text, order)
        )
        expected.append(
            (
                doc_id,
                len(counts),
                np.count_nonzero(counts),
                unigram_log_prob,
                log_prob,
                10 ** (-log_prob / len(counts)),
            )
        )
    assert_rows(score_texts(make_documents_df(spark, eval_rows), model), expected)


def test_multi_hop_count_shuffle_produces_same_model(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(n, generate_prose(n % 50, 30 + n)) for n in range(120)]
    )
    expected = rows_of(score_texts(docs_df, train_language_model(docs_df)))
    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", 3)
    model = train_language_model(docs_df, shard_bytes=5_000)
    assert ngram_counts.hop_moduli(model.shards) == [3, 9, 18]
    assert_rows(score_texts(docs_df, model), expected)


def test_routed_and_memory_mapped_lookups_produce_same_scores(
    spark, monkeypatch, tmp_path
):
    train_rows = [
        *edge_case_rows(),
        *((100 + n, generate_prose(n % 50, 30 + n)) for n in range(120)),
    ]
    train_df = make_documents_df(spark, train_rows)
    eval_df = make_documents_df(
        spark,
        [
            *train_rows,
            (10, generate_prose(777, 500)),
            (11, generate_prose(1, 50, "bb")),
        ],
    )
    mapped_model = train_language_model(train_df)
    train_language_model(
        train_df, folder=str(tmp_path), shard_bytes=20_000, max_mapped_bytes=1_000
    )
    routed_model = load_language_model(spark, str(tmp_path))
    assert routed_model.routed and not mapped_model.routed
    monkeypatch.setattr(routed_lookups, "BLOCK_BYTES", 5_000)
    assert_rows(
        score_texts(eval_df, routed_model), rows_of(score_texts(eval_df, mapped_model))
    )


def test_routing_depends_on_model_size_not_corpus_size(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_prose(1, 200)) for n in range(500)]
    )
    assert not train_language_model(docs_df, max_mapped_bytes=200_000).routed


def test_routed_model_keeps_word_ids_and_cleans_up_shuffles(
    spark, monkeypatch, tmp_path
):
    train_rows = [(n, generate_prose(n % 50, 30 + n)) for n in range(120)]
    train_df = make_documents_df(spark, train_rows)
    eval_df = make_documents_df(
        spark, [*train_rows, (200, generate_prose(1, 50, "bb"))]
    )
    expected = rows_of(
        score_texts(eval_df, train_language_model(train_df, folder=str(tmp_path)))
    )
    vocabulary_bytes = sum(file.stat().st_size for file in (tmp_path / "0").iterdir())
    model = train_language_model(train_df, max_mapped_bytes=vocabulary_bytes)
    assert model.routed and not model.hashes_words
    monkeypatch.setattr(routed_lookups, "BLOCK_BYTES", 10_000)
    with leaving_no_shuffles(spark):
        assert_rows(score_texts(eval_df, model), expected)


def test_unmappable_shard_is_cached_until_another_shard_is_read(tmp_path, monkeypatch):
    opened_files = []

    def open_without_mmap(uri: str) -> pa.NativeFile:
        opened_files.append(uri.rpartition("/")[2])
        return pa.OSFile(str(tmp_path / opened_files[-1]))

    for shard in range(2):
        write_shard(
            tmp_path.as_uri(),
            shard,
            np.array([shard], np.uint64),
            [np.array([7], np.uint64)],
            64,
        )
    monkeypatch.setattr(hash_arrays, "open_mapped", open_without_mmap)
    table = HashArrays(tmp_path.as_uri(), 2, 1)
    assert [
        table.look_up(np.array([key], np.uint64)).item() for key in (0, 2, 1, 3, 0)
    ] == [7, 0, 7, 0, 7]
    assert opened_files == ["0.arrow", "1.arrow", "0.arrow"]


@pytest.mark.parametrize("routed", [False, True])
def test_handles_empty_inputs(spark, routed):
    model = replace(train_language_model(make_documents_df(spark, [])), routed=routed)
    assert score_texts(make_documents_df(spark, []), model).count() == 0
    assert_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_blocks_sum_counts_without_overflow():
    def make_block(words: list[int], counts: list[int]) -> pa.RecordBatch:
        return to_blocks(Counts([np.array(words, np.uint64)], [np.array(counts)]), 1, 0)

    _, sums = from_blocks(
        pa.Table.from_batches(
            [make_block([1, 1, 2**60], [200, 100, 1]), make_block([1], [2**40])]
        ),
        1,
        1,
    )
    assert dict(zip(sums.words[0].tolist(), sums.counts[0].tolist())) == {
        1: 2**40 + 300,
        2**60: 1,
    }


@pytest.mark.parametrize("size", [0, 1, 4_096])
@pytest.mark.parametrize("limit", [50, 2**20, 2**64])
def test_hashes_are_sorted_even_if_only_low_bits_differ(size, limit):
    hashes = np.random.default_rng(size).integers(limit, size=size, dtype=np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert np.array_equal(sorted_hashes, np.sort(hashes)) and np.array_equal(
        indices, np.argsort(hashes, kind="stable")
    )


@pytest.mark.parametrize("stored_bits", [32, 64])
@pytest.mark.parametrize("size", [0, 1, 40, 20_000])
def test_hash_arrays_round_trip(tmp_path, size, stored_bits):
    hashes = np.random.default_rng(size).integers(
        2**64, size=size + 500, dtype=np.uint64
    )
    for shard in range(3):
        shard_hashes = np.sort(hashes[:size][hashes[:size] % 3 == shard])
        write_shard(
            tmp_path.as_uri(),
            shard,
            shard_hashes,
            [shard_hashes % 7 + 1, shard_hashes % 70_000],
            stored_bits,
        )
    actual = HashArrays(tmp_path.as_uri(), 3, 2).look_up(hashes).T
    assert np.array_equal(
        actual,
        np.array([hashes % 7 + 1, hashes % 70_000]) * (np.arange(len(hashes)) < size),
    )
