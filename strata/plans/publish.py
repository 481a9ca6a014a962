"""Publication of stored relations: write first, then show everything with one record.

A :class:`Publication` writes each relation to a new folder
``<root>/published/<layer>/<name>/run_id=<run>`` and finally adds one commit record
that names them all.  The catalog views look the newest committed run up in those
records, so one new record moves every view of a run at the same moment.  A run that
stops before its record leaves folders that nobody reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.sources.sinks import write_table

#: Stored order lines are partitioned by the year of this date column, so reads
#: filtered on the order date skip whole years.  The partition column is derived
#: and dropped again when a table is read back.
PARTITION_DATES = {"silver_sales": "sls_order_dt", "fact_sales": "order_date"}
YEAR_PARTITION = "order_year_part"


def new_run_id() -> str:
    """A new id that sorts after the ids of earlier runs."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def relation_path(root: str, layer: str, name: str, run_id: str | None = None) -> str:
    """Folder of a published relation, or of one run of it."""
    folder = f"{root.rstrip('/')}/published/{layer}/{name}"
    return folder if run_id is None else f"{folder}/run_id={run_id}"


def write_layer(df: DataFrame, path: str, date_col: str | None = None, in_place: bool = False) -> DataFrame:
    """Write a relation, by year of ``date_col`` if given, and return it as read back.

    Rows of a year are gathered first, else every task writes a file for every year.
    Adaptive execution splits large years, so files stay of moderate size.  ``in_place``
    writes each task's rows without moving them: right where tasks are few and large.
    """
    if date_col is None:
        return write_table(df, path)
    by_year = df.withColumn(YEAR_PARTITION, F.year(date_col))
    if not in_place:
        by_year = by_year.hint("rebalance", F.col(YEAR_PARTITION))
    write_table(by_year, path, partition_by=[YEAR_PARTITION])
    return read_layer(df.sparkSession, path, df.columns)


def read_layer(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored relation, without the derived year partition column."""
    df = spark.read.parquet(path)
    if columns is None:
        columns = [c for c in df.columns if c != YEAR_PARTITION]
    return df.select(*columns)


class Publication:
    """One run that writes relations below ``root`` and publishes them together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = new_run_id()
        self.written: dict[str, tuple[str, DataFrame]] = {}

    def write(self, df: DataFrame, layer: str, name: str, in_place: bool = False) -> DataFrame:
        """Write a relation of this run (see :func:`write_layer`); returns it as read back."""
        path = relation_path(self.root, layer, name, self.run_id)
        stored = write_layer(df, path, PARTITION_DATES.get(name), in_place)
        self.written[name] = (layer, stored)
        return stored

    def commit(self) -> None:
        """Publish everything written so far with one record, then make sure views exist."""
        now = dt.datetime.now(dt.timezone.utc)
        record = self.spark.createDataFrame(
            [(layer, name, now) for name, (layer, _) in self.written.items()],
            "layer string, table_name string, committed_at timestamp")
        record.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/run_id={self.run_id}")
        for name, (layer, stored) in self.written.items():
            register_view(self.spark, self.root, layer, name, stored.columns)


def register_view(spark: SparkSession, root: str, layer: str, name: str, columns: list[str]) -> None:
    """Create the catalog view that reads the newest committed run of a relation."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {layer}.{name} AS
        SELECT {listed} FROM parquet.`{relation_path(root, layer, name)}`
        WHERE run_id = (SELECT max_by(run_id, struct(committed_at, run_id))
                        FROM parquet.`{root.rstrip('/')}/commits`
                        WHERE layer = '{layer}' AND table_name = '{name}')""")


def published_runs(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """Layer and newest committed run of each published relation; empty before the first."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    newest = commits.groupBy("layer", "table_name").agg(
        F.max_by("run_id", F.struct("committed_at", "run_id")).alias("run_id"))
    return {r.table_name: (r.layer, r.run_id) for r in newest.collect()}
