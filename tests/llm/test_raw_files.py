import gzip
import random
from codecs import BOM_UTF8

import pyarrow as pa
import pytest

from gatehouse.llm.raw_files import iter_file_chunks, read_raw_lines
from tests.support import assert_rows_equal

# Synthetic files. In most of them, the content does not match the file extension.
FILES = {
    "noise.gz": random.Random(0).randbytes(200_000),
    "noise.warc": random.Random(1).randbytes(200_000) + b"\n",
    "sound.GZ": gzip.compress(b"stays compressed\n", mtime=0),
    "breaks.warc": b"\n\n\r\n\r\r\n\0\xff\n\n" * 30,
    "feed.warc": b"\n",
    "unended.bz2": b"no line feed",
    "marked.warc": BOM_UTF8 + b"text\n",
    "marked and unended.warc": BOM_UTF8 + b"text",
}


@pytest.mark.parametrize("split_bytes", ["30k", "128m"])
def test_preserves_file_content_regardless_of_splits_and_batches(
    spark, configure, tmp_path, split_bytes
):
    def reassemble_files(batches):
        for path, chunks in iter_file_chunks(batches):
            yield pa.record_batch(
                {"name": [path.split("/")[-1]], "content": [b"".join(chunks)]}
            )

    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    actual = read_raw_lines(spark, tmp_path).mapInArrow(
        reassemble_files, "name string, content binary"
    )
    expected = [
        (name, content.removeprefix(BOM_UTF8)) for name, content in FILES.items()
    ]
    assert_rows_equal(actual.selectExpr("url_decode(name)", "content"), expected)


def test_file_without_extension_raises_instead_of_being_skipped(spark, tmp_path):
    (tmp_path / "archive").write_bytes(b"text")
    with pytest.raises(ValueError, match="needs a suffix"):
        read_raw_lines(spark, tmp_path)
