"""Readers for the raw tables and the headed CSV feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.schemas import FEEDS, RAW_TABLES


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw parquet table with its declared schema.

    Reading with the declared schema keeps column types stable whatever the
    writer chose, and lets Catalyst prune columns and push filters to the scan.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(source_dir, name))


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """User events: ``event_id``, ``ts`` without time zone, ``user_id``, ``event_type`` and more."""
    return spark.read.parquet(raw_path(source_dir, "events"))


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed CSV feed by column position and type it strictly.

    Every field is read as text first: an unquoted empty field is NULL while a
    quoted empty field (``""``) stays an empty string, and the typing step
    raises on a value that does not fit its declared type, so a bad feed fails
    the load instead of turning into NULLs.  Only columns the caller keeps are
    validated lazily; :func:`strata.sources.sinks.write_table` writes them all.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    text = (spark.read.schema(text_schema)
            .option("header", "true")
            .option("mode", "FAILFAST")
            .option("nullValue", "\u0001")
            .option("emptyValue", "")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    typed = []
    for field in schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, StringType):
            typed.append(F.when(col != F.lit("\u0001"), col).alias(field.name))
        else:
            # An unquoted empty field arrives as NULL; anything else must parse, blanks too.
            typed.append(col.cast(field.dataType).alias(field.name))
    return text.select(*typed)


def load_bronze(spark: SparkSession, csv_paths: dict[str, str], target_dir: str) -> str:
    """Load the six headed CSV feeds strictly and write them as raw parquet tables.

    ``csv_paths`` maps each feed name (``crm_customer_info``, ...) to its CSV file
    or folder.  Every column is typed by its declared schema and written, so a
    bad value anywhere fails the load.  Returns ``target_dir``, which then holds
    ``<feed>.parquet`` for every feed and can be passed to any job as its source.
    """
    missing = set(FEEDS) - set(csv_paths)
    if missing:
        raise ValueError(f"no CSV given for {sorted(missing)}")
    for name, schema in FEEDS.items():
        load_csv(spark, csv_paths[name], schema).write.mode("errorifexists") \
            .parquet(raw_path(target_dir, name))
    return target_dir
