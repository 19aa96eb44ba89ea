"""DataFrame utilities and gateway operations analytics for a shared Spark cluster.

This module exports general-purpose helpers for analysts. The built-in jobs are in ``warehouse``,
``gateway``, ``logs``, ``streaming`` and ``models``.
"""

from gatehouse.functions import bucket, concat_text, widen
from gatehouse.operators.joins import audit_join, left_join
from gatehouse.operators.payloads import decode_json, encode_json
from gatehouse.operators.statistics import profile
from gatehouse.operators.verbs import (
    arrange,
    before,
    derive,
    rename,
    sample,
    since,
    summarize,
    top,
    top_distinct,
)
from gatehouse.session import build_session
from gatehouse.sources.catalog import (
    browse,
    databases,
    open_table,
    register_view,
    tables,
)
from gatehouse.sources.files import (
    read_csv,
    read_parquet,
    write_csv,
    write_json,
    write_parquet,
)
from gatehouse.sources.local import collect, collect_frame, sequence
from gatehouse.sources.statements import execute, query, run_script

__all__ = [
    "arrange",
    "audit_join",
    "before",
    "browse",
    "bucket",
    "build_session",
    "collect",
    "collect_frame",
    "concat_text",
    "databases",
    "decode_json",
    "derive",
    "encode_json",
    "execute",
    "left_join",
    "open_table",
    "profile",
    "query",
    "read_csv",
    "read_parquet",
    "register_view",
    "rename",
    "run_script",
    "sample",
    "sequence",
    "since",
    "summarize",
    "tables",
    "top",
    "top_distinct",
    "widen",
    "write_csv",
    "write_json",
    "write_parquet",
]
