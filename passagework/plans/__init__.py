"""Predefined queries over a directory of help desk tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
intermediate tables also take a `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Sibling `*_sql` modules provide equivalent DuckDB SQL for the tests.
"""

__all__ = [
    "answering",
    "approximate",
    "chat",
    "chunk_table",
    "evaluation",
    "indexing",
    "ingestion",
    "learning",
    "own_models",
    "requests",
    "streams",
]
