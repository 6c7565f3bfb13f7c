"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import to_multiset, make_df

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "digest document row key node count size group unit point label family chunk words template "
    "length place bytes doc version start ranges masked first_id least _piece _table_digest"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiourstln")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with ids starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


LONG_TEXT = generate_text(99, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "word"),
    (5, LONG_TEXT),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (7, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-8, "naïve 東京 🙂 e\u0301 \x00 İß"),
]


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicates and column name collisions."""
    extra_columns = {
        name: lit("mine")
        for name in (*INTERNAL_COLUMN_NAMES, *conflicting_columns, "with.dot")
    }
    df = make_df(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    return df.withColumns(extra_columns | {"lang": lit(None).cast("string")})


def collect_edge_case_rows(result: DataFrame, *added_columns: str) -> list:
    """Collect ``result``, asserting it kept all rows and columns of ``make_edge_case_documents``."""
    rows = result.collect()
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", "lang", "with.dot", *INTERNAL_COLUMN_NAMES, *added_columns]
    )
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    return rows
