"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "count key words lines size start length rank whole found digest locator path_parts keep kept"
    " component_id n_lines offset a.b `quoted`"
).split()


def table(rows: Iterable[tuple], schema: str = DOCS_SCHEMA) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with conflicting columns that operators must tolerate."""
    df = spark.createDataFrame(table(rows, schema)).repartition(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write(path: Path, rows: Iterable[tuple], schema: str = DOCS_SCHEMA) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def make_rows_with_edge_cases(texts: Iterable[str]) -> list[tuple]:
    """Assign random ids to the texts and add null, blank, very long, duplicate and null-id rows."""
    rng = random.Random(0)
    long_text = " ".join(random_words(rng, 60_000))
    edge_cases = [
        None,
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "É é\u00a0x \x1c 😀\x00",
    ]
    texts = [*texts, *edge_cases, long_text, long_text + " end"]
    ids = rng.sample(range(-5, 3 * len(texts)), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rows = list(zip(ids, texts))
    return [*rows, rows[0], rows[0], (rows[1][0], ""), (None, rows[2][1])]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its greatest text, ordered by id. Null text is treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that it is unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: tuple(row[1:]) for row in rows}
