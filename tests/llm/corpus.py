"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldlake.llm.jobs import END_OF_DOCUMENT_ID, resolve_tokenizer_path

SYLLABLES = {
    "en": "the ing th er on an wh ly tion sh ea".split(),
    "de": "sch ung ein ber ü keit ß tz der ge ä".split(),
    "es": "ción ñ os as que ado ll rr í mente ue".split(),
    "ru": "ст ов ни ра ко ть ый ше на ли до".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "?! 123 ...",
    "  Two\tWORDS\n",
    "no\u00a0break\u2003spaces\x1cstay\x85inside\x00words",
    "J\u030c İSTANBUL ΟΔΟΣ Straße e\u0301 =\u0338 it's I'LL ''s a×b",
    "日本語のテキスト 😀 مرحبا",
    "before <|endoftext|>after <|ENDOFTEXT|> <|startoftext|>",
    "x" * 5_000,
    "again " * 3_000,
]
# Column names the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row doc found origin source rank draw lane slice count start mentions edits row_no".split(),
    *("with.dot", "with`tick"),
)


def generate_text(num_words: int, seed: object, lang: str = "en") -> str:
    """Generate deterministic synthetic text with one to four syllables per word."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge-case rows, including a very long text, duplicate rows and IDs, and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, "long")], 1_000))
    duplicate = (2_000, generate_text(30, "twice"))
    return [
        *rows,
        duplicate,
        duplicate,
        (2_000, generate_text(30, "other")),
        (None, generate_text(30, "nameless")),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` tuples. Row order is not preserved."""
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from ``(doc_id, text[, lang])`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def write_tables(input_dir, **tables: pa.Table) -> str:
    """Write each table to ``input_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


@cache
def library_tokenizer() -> Tokenizer:
    """Load the production tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path())


def reference_token_ids(text: str | None) -> list[int]:
    """Return the library's token IDs for ``text``, followed by the end-of-document ID."""
    return [
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT_ID,
    ]


def ids_to_bytes(token_ids: list[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
