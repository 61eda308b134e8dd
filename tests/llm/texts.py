"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import create_df

# Column names that operators use internally.
CONFLICTING_COLUMNS = "key _key _salt value name score label fingerprint kept keep_id group_size position count part".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text. Different seeds are unlikely to produce the same word sequence."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text(0, 200_000)

# Covers nulls, empty, blank and very long texts, duplicate rows, one ID with two texts, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, LONG_TEXT),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(6, 60)),
    (6, generate_text(7, 60)),
    (None, generate_text(8, 60)),
    (None, generate_text(6, 60)),
    (None, None),
    (-(2**63), "  İß\x00 É x y \U0001f3ac\x1c <|endoftext|> "),
]
EDGE_CASE_DOCUMENTS = list(
    dict.fromkeys((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
)


def documents(*given: tuple) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_df("doc_id long, text string", *given)


def make_labels(*given: tuple) -> DataFrame:
    """Create a labels DataFrame from ``(doc_id, label)`` tuples."""
    return create_df("doc_id long, label int", *given)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def odd_documents() -> DataFrame:
    """Return the edge-case rows as a multi-partition DataFrame with conflicting column names."""
    return with_conflicting_columns(documents(*EDGE_CASE_ROWS)).repartition(3)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, using only ``columns`` if specified."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the documents in ``data_dir`` and the language model's holdout split, ``folds``."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{Path(data_dir, 'documents.parquet')}'"
        )
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        return connection.sql(sql).fetchall()
