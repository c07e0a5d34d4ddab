"""Benchmark passages in training texts, found by spaced seeds with built-in functions only.

A *seed* is the hash of the words that a mask such as ``1111011`` picks at some position; words under a 0
may differ. Benchmark items and documents are joined on their seeds, and every hit is verified by comparing
the words around it.

The corpus is read once and neither its texts nor its positions are shuffled. A Bloom filter of the benchmark's
seeds, of fixed greatest size, is broadcast; only the few positions that pass it go on to the join, each with
its surrounding words. The benchmark itself may therefore be of any size.

A template that many items and many documents share would pair them all. Such a *crowded* seed is replaced by
longer ones whose agreement already makes an overlap, so that one passage can stand for all that have it.
"""

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    col,
    count_distinct,
    explode,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reeltally.llm.bloom import flag_bloom_matches
from reeltally.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, exclude_documents
from reeltally.operators.joins import lookup
from reeltally.scratch import materialize

# Runs of letters, marks and digits, so that case, punctuation and line breaks hide nothing.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if it has ``window`` of its consecutive words, up to ``substitutions`` changed.

    Words that would lie beyond an end of the document count as changed. An item shorter than the window must
    appear whole and unchanged. One shorter than every mask is too short to tell from chance, and is ignored.
    Masks that could miss an overlap raise a ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        placements = [
            {start + offset for offset, picks in enumerate(mask) if picks == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(picked.isdisjoint(changed) for picked in placements):
                raise ValueError(
                    f"the masks miss a window whose words {changed} are changed"
                )

    @property
    def shortest_mask(self) -> int:
        """The fewest words that have a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How many words before a seed a window that holds it may start."""
        return self.window - self.shortest_mask

    @property
    def tolerated_changes(self) -> list[tuple[int, ...]]:
        """Every choice of a window's words that may be changed, the empty one first."""
        places = range(self.window)
        return [
            changed
            for count in range(self.substitutions + 1)
            for changed in combinations(places, count)
        ]


def _word_at(offset: int) -> Column:
    return get("words", col("position") + offset)


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """A row for each ``position`` and ``seed`` of each ``text``, beside the hashes of all its ``words``."""
    words = transform(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )
    last = size("words") - rule.shortest_mask
    positions = texts.withColumn("words", words).withColumn(
        "position", explode(when(last >= 0, sequence(lit(0), last)))
    )
    # A mask that runs past the end hashes fewer words, and at worst makes a hit that fails verification.
    seeds = [
        xxhash64(
            lit(number),
            *(_word_at(offset) for offset, picks in enumerate(mask) if picks == "1"),
        )
        for number, mask in enumerate(rule.masks)
    ]
    return positions.withColumn("seed", explode(array(*seeds)))


def _seed_context(rule: OverlapRule) -> Column:
    """The words of all windows that hold a seed, null beyond the ends of the text."""
    return array(*(_word_at(offset) for offset in range(-rule.reach, rule.window)))


def _overlap_length(rule: OverlapRule) -> Column:
    """How many words an overlap with the item has: a window, or all of a shorter item."""
    return least(size(array_compact("item_words")), lit(rule.window))


def _min_substitutions(rule: OverlapRule) -> Column:
    """Over the windows around a hit that keep the rule. Null if none does."""
    length = _overlap_length(rule)
    allowed = when(length == rule.window, rule.substitutions).otherwise(0)

    def in_window(start: Column) -> Column:
        item, own = (
            F.slice(words, start, rule.window) for words in ("item_words", "own_words")
        )
        changed = length - size(
            array_compact(zip_with(item, own, lambda a, b: when(a == b, True)))
        )
        return when(
            (size(array_compact(item)) == length) & (changed <= allowed), changed
        )

    return array_min(transform(sequence(lit(1), lit(rule.reach + 1)), in_window))


def _extract_spans(rows: DataFrame, words: str, rule: OverlapRule) -> DataFrame:
    """A row for each ``span`` of the words around a seed that has a ``length`` which an overlap may have."""
    sized = rows.withColumn(
        "length", explode(sequence(lit(rule.shortest_mask), lit(rule.window)))
    )
    placed = sized.withColumn(
        "start", explode(sequence(rule.window - col("length"), lit(rule.reach)))
    )
    return placed.withColumn("span", F.slice(words, col("start") + 1, "length"))


def _extend_seeds(spans: DataFrame, rule: OverlapRule) -> DataFrame:
    """A row with a new ``seed`` for each choice of a span's words whose agreement makes an overlap."""
    choices = from_json(lit(json.dumps(rule.tolerated_changes)), "array<array<int>>")
    allowed = when(col("length") == rule.window, choices).otherwise(
        F.slice(choices, 1, 1)
    )
    picked = [
        when(~array_contains("changed", offset), get("span", offset))
        for offset in range(rule.window)
    ]
    varied = spans.withColumn("changed", explode(allowed))
    return varied.withColumn(
        "seed", xxhash64("seed", "start", "length", "changed", *picked)
    )


def _find_hot_seeds(rows: DataFrame, crowd: int) -> DataFrame:
    return rows.groupBy("seed").count().filter(col("count") > crowd).select("seed")


def _join_on_seeds(
    candidates: DataFrame, passages: DataFrame, rule: OverlapRule, crowd: int
) -> DataFrame:
    """Pairs among which each candidate finds its closest passage. Their number is linear in the two sides."""
    templates = _find_hot_seeds(passages, crowd)
    if templates.isEmpty():
        return lookup(candidates, passages, "seed")
    candidates = materialize(candidates, "candidates")
    crowded = materialize(
        templates.join(_find_hot_seeds(candidates, crowd), "seed"), "crowded"
    )

    spans = _extract_spans(
        lookup(passages, crowded, "seed", "left_semi"), "item_words", rule
    )
    whole = spans.filter(col("length") == _overlap_length(rule)).filter(
        "length = size(array_compact(span))"
    )
    firsts = (
        _extend_seeds(whole, rule)
        .groupBy("seed")
        .agg(F.min(struct("item_id", "item_words")).alias("first"))
    )
    index = lookup(passages, crowded, "seed", "left_anti").unionByName(
        firsts.select("seed", "first.*")
    )
    index = materialize(index, "seeds")

    longer = _extend_seeds(
        _extract_spans(
            lookup(candidates, crowded, "seed", "left_semi"), "own_words", rule
        ),
        rule,
    )
    longer = (
        flag_bloom_matches(longer, index, "seed")
        .filter("maybe")
        .select(candidates.columns)
    )
    return lookup(
        lookup(candidates, crowded, "seed", "left_anti").unionByName(longer),
        index,
        "seed",
    )


def find_seed_hits(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule, crowd: int
) -> DataFrame:
    """The places where a document shares a seed with an item, with the ``own_words`` and ``item_words`` around it."""
    seeded = _extract_seeds(benchmark.select("item_id", "text"), rule)
    passages = seeded.groupBy("seed", _seed_context(rule).alias("item_words"))
    passages = materialize(passages.agg(F.min("item_id").alias("item_id")), "seeds")

    positions = flag_bloom_matches(
        _extract_seeds(documents.select(*document_key(), "text"), rule),
        passages,
        "seed",
    )
    candidates = positions.filter("maybe").select(
        *DOCUMENT_KEY_COLUMNS,
        "position",
        "seed",
        _seed_context(rule).alias("own_words"),
    )
    return _join_on_seeds(candidates, passages, rule, crowd)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    crowd: int = 512,
) -> DataFrame:
    """The documents that overlap a benchmark of ``item_id`` and ``text``, by identity, with the evidence.

    ``verified_hits`` counts the word positions at which a seed passed verification, ``first_word`` and
    ``last_word`` are the first and last of them, and ``item_id`` and ``substitutions`` describe the closest overlap;
    the smallest item wins a tie. Null and short texts overlap nothing. Repeated items count once, and so do rows
    repeated in both id and text. A seed is crowded if both sides have it more than ``crowd`` times, which doesn't
    affect the result.
    """
    hits = find_seed_hits(documents, benchmark, rule, crowd).withColumn(
        "substitutions", _min_substitutions(rule)
    )
    verified = when(col("substitutions").isNotNull(), col("position"))
    evidence = hits.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        count_distinct(verified).alias("verified_hits"),
        F.min(verified).alias("first_word"),
        F.max(verified).alias("last_word"),
        F.min(when(verified.isNotNull(), struct("substitutions", "item_id"))).alias(
            "closest"
        ),
    )
    return evidence.filter("verified_hits > 0").select("*", "closest.*").drop("closest")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Each row's ``doc_id``, whether it is ``contaminated``, and the evidence of :func:`benchmark_overlaps`.

    Rows with null or repeated ids are judged by their own text, and other columns are ignored. An empty
    benchmark flags nothing, and an empty table gives no rows.
    """
    overlaps = materialize(
        find_benchmark_overlaps(documents, benchmark, rule), "overlaps"
    )
    rows = documents.select(*document_key())
    judged = rows.join(
        overlaps,
        [rows[name].eqNullSafe(overlaps[name]) for name in DOCUMENT_KEY_COLUMNS],
        "left",
    )
    contaminated = col("verified_hits").isNotNull().alias("contaminated")
    return judged.select(
        rows["doc_id"], contaminated, *overlaps.drop(*DOCUMENT_KEY_COLUMNS).columns
    ).fillna({"verified_hits": 0})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows, with all their columns, that overlap no benchmark item."""
    return exclude_documents(
        documents, find_benchmark_overlaps(documents, benchmark, rule)
    )
