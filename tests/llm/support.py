"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
from importlib import resources

from pyspark.sql.functions import lit

from gatehouse.sources.local import create_local_dataframe
from tests.support import connect_duckdb

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "place",
        "digest",
        "winner",
        "rank",
        "count",
        "fingerprint",
        "root",
        "size",
        "draw",
    ),
    *(
        "stratum",
        "copies",
        "whole",
        "picks",
        "target",
        "ids",
        "length",
        "offset",
        "score",
        "p",
    ),
    *(
        "guess",
        "language",
        "host",
        "path",
        "words",
        "payload",
        "uri",
        "number",
        "_id",
        "a.b",
    ),
)

LONG_TEXT = " ".join(f"word{n % 5003}" + "\n" * (n % 40 == 0) for n in range(100_000))

EDGE_CASE_DOCUMENTS = [
    (1, "the same  text", "en", "a"),
    (1, "the same  text", "en", "a"),
    (2, "the\tsame\r\ntext", None, None),
    (3, None, "en", "a"),
    (4, "", "fr", "b"),
    (5, " \n ", None, "b"),
    (None, "a text whose id is missing", "en", None),
    (None, "quite another one, also nameless", "en", "b"),
    (6, "Ünïcode \U0001f600 and\u00a0no\u2003ASCII space \x00", "de", "é"),
    (6, "a second text under one id", "en", "a"),
    (7, LONG_TEXT, "en", "a"),
    (None, None, None, None),
]


def documents(spark, rows):
    """Create a documents DataFrame, filling omitted ``lang`` and ``source`` values with null."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def run_spec_sql(data_dir, name, package="gatehouse.llm"):
    """Run one of a package's SQL files in DuckDB and return the result rows."""
    query = (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
