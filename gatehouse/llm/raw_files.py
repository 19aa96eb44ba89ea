"""Stream the raw bytes of arbitrarily large files through a task, a few megabytes at a time.

Spark's binary source loads each file into memory and rejects files over 2 GB. The text source
streams, but decompresses based on the file suffix and fails on the first corrupt byte. With
Hadoop's passthrough codec registered for that suffix, it yields the raw bytes as lines, in order
and within a single task.

The only data lost is a leading UTF-8 byte order mark, which the text source strips.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_LINE_FEED = b"\n"
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
# The codec's extension config key in unshaded and shaded Hadoop builds.
_SUFFIX_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows for :func:`iter_file_chunks`. Each must have a suffix."""
    files = spark.read.text(str(path)).inputFiles()
    suffixes = sorted(set(map(_get_file_suffix, files))) or [".gz"]
    return reduce(
        DataFrame.union, (_lines(spark, str(path), suffix) for suffix in suffixes)
    )


def iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and byte chunks from one task's :func:`read_raw_lines` batches."""
    for (path, size), chunks in groupby(_iter_line_chunks(batches), itemgetter(0, 1)):
        yield path, _restore_line_feeds(map(itemgetter(2), chunks), size)


def _get_file_suffix(file: str) -> str:
    if not (match := re.search(r"\.[\w-]+$", file)):
        raise ValueError(
            f"cannot stream {file}: its name needs a suffix, such as .warc or .gz"
        )
    return match.group()


def _lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    reader = spark.read.options(
        **_PASSTHROUGH_CODEC_OPTIONS, **dict.fromkeys(_SUFFIX_OPTIONS, suffix.lower())
    )
    lines = reader.text(path, lineSep=_LINE_FEED.decode(), pathGlobFilter=f"*{suffix}")
    return lines.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )


def _iter_line_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield ``(path, size, joined lines)`` for each file in each batch."""
    for batch in filter(len, batches):
        paths, sizes, lines = batch.columns
        offsets = [0, *pc.run_end_encode(paths).run_ends.to_pylist()]
        lines_by_file = pa.ListArray.from_arrays(offsets, lines)
        for start, joined in zip(
            offsets, pc.binary_join(lines_by_file, pa.scalar(_LINE_FEED, lines.type))
        ):
            yield paths[start].as_py(), sizes[start].as_py(), joined.as_py()


def _restore_line_feeds(
    line_chunks: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Reinsert line feeds between chunks, using the file size to detect a trailing line feed."""
    for index, line_chunk in enumerate(line_chunks):
        chunk = _LINE_FEED + line_chunk if index else line_chunk
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes - len(_LINE_FEED) in (0, len(BOM_UTF8)):
        yield _LINE_FEED
