"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import plain_sql
from wickline.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "size",
        "hash",
        "row",
        "score",
        "count",
        "words",
        "ids",
        "document",
        "identity",
        "origin",
        "slot",
    ),
    *(
        "fingerprint",
        "grade",
        "Secrets",
        "token",
        "rank",
        "json",
        "id",
        "place",
        "_salt",
        "a.b",
        "back`tick",
    ),
)


def table(spark, columns, rows):
    return create_local_dataframe(spark, list(rows), StructType.fromDDL(columns))


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults],
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed, num_words, syllables=("th", "er", "ing", "an", "ou", "st", "ble", "wh")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query_name, data_dir):
    """Run one of the package's reference SQL queries in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(plain_sql.load_statements()[query_name]).to_arrow_table()
