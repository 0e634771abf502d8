"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key score labels label count words rate copies spans size n_words n_tokens row document "
    "membership draw found scan kept first shingles domain ids"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, alphabet: str = "abdefghilmnoprstu") -> str:
    """Generate a text of random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "Émile İ K 😀😀 \x00 ß x\x85y"),
    (904, "one"),
    (905, prose(905, 60)),
    (905, prose(905, 60)),
    (906, prose(906, 60)),
    (906, prose(907, 60)),
    (None, prose(908, 60)),
    (None, None),
    (-(2**63), prose(909, 40_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of (id, text) rows with null metadata and conflicting columns."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in metadata_types.items()
            }
        )
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


class Corpus:
    """A directory of Parquet tables containing documents, labels and embeddings."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def column(self, table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{self.path}/{table_name}.parquet")
        return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))

    @cached_property
    def texts(self) -> dict[int, str]:
        return self.column("documents", "text")

    def sql(self, statement: str) -> list[tuple]:
        connection = duckdb.connect()
        connection.register(
            "documents", pq.read_table(f"{self.path}/documents.parquet")
        )
        return connection.sql(statement).fetchall()
