"""Reading corpus tables, with the session settings that bound the memory of Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from strata.session import configure
from strata.sources.raw import raw_path

#: Texts can be long, so batches sent to Python hold few rows and few bytes.
ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def corpus_session(spark: SparkSession) -> SparkSession:
    """Apply the settings of the library and :data:`ARROW_CONF` to a session."""
    configure(spark)
    for key, value in ARROW_CONF.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return corpus_session(spark).read.parquet(raw_path(source_dir, name))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a text column has at most ``most_bytes`` in each part, or one row."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    begin = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > most_bytes:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length
    if begin < batch.num_rows:
        yield batch.slice(begin)
