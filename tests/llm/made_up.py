"""Test documents for the corpus operators. All texts and languages are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na no ta to ra ri".split(),
    "bb": "sch ber gen ung lich heit ver zu öl ün".split(),
    "cc": "да но ли ра ск ов ет жи цу".split(),
}

# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "bucket candidates count digest features fingerprint held_out item_id keeper kept key label length merit "
    "number position score seed shard spans text_hash tree words odd.name"
).split()


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences and lines of synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + sep for sep in separators
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, duplicate rows, duplicate IDs and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_prose(1, 30)),
        (None, generate_prose(2, 30)),
        (None, None),
        (4, generate_prose(2, 30)),
        (5, generate_prose(3, 40)),
        (5, generate_prose(3, 40)),
        (5, generate_prose(4, 40)),
        (6, generate_prose(5, 30_000)),
        (7, "x" * 30_000),
        (8, "One"),
        (9, "12 34 — !?"),
        (
            -(2**63),
            "İß ÀB\u00a0c \u2003 d\x00e\x1cf 日本語 \U0001f3ac it's <|endoftext|>  \n\n end ",
        ),
    ]


def arrow_documents(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, lang]) rows, with extra columns to test for name collisions."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["text", "lang", *CLASHING_COLUMNS], pa.string()),
        }
    )
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, "extra")
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) | extra_columns for row in rows], schema
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Return the output of :func:`arrow_documents` as a DataFrame."""
    return spark.createDataFrame(arrow_documents(rows))


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, quality) rows."""
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_benchmark_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of benchmark items, with ``item_id`` starting at 0."""
    return (
        make_documents_df(spark, enumerate(texts))
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and return its token IDs."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
