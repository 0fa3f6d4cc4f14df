"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.expected_sql import build_expected_sql
from tests.comparison import assert_same_rows, sort_rows, collect_sorted

Row = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc_key",
        "row",
        "words",
        "score",
        "count",
        "node",
        "region",
        "length",
        "start",
        "spans",
        "position",
        "rank",
    ),
    *(
        "_slot",
        "_mask",
        "_doc_id",
        "keep_one",
        "n_words",
        "component_id",
        "sequence_id",
        "lang_pred",
    ),
    *("tree", "notices"),
)

EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, "Lone"),
    (-5, "ÉCOLE école İstanbul ΟΔΟΣ 𝔘𝔫𝔦 😀\u00a0no\u2028break \x00 nul"),
    (None, "a text without an id"),
    (None, "another text that has no id"),
    (None, None),
    (-6, "the very same row twice"),
    (-6, "the very same row twice"),
    (-7, "one id with this text"),
    (-7, "and with a different one"),
    (2**62, "x" * 100_000),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a three-partition documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python execution, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def assert_matches_reference_sql(df: DataFrame, query_name: str, folder: Path) -> None:
    """Assert that the DataFrame's rows match the named reference query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = connection.sql(build_expected_sql(query_name))
        assert_same_rows(
            collect_sorted(df.select(*expected.columns)), sort_rows(expected.fetchall())
        )
