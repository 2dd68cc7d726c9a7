"""Readers for the raw billing tables (Parquet or CSV), always with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import RAW_SCHEMAS

# A null marker that no value can equal, so that only a truly empty CSV field reads as null.
NO_TEXT = "\u0000"


def table_path(data_dir: str, table: str, extension: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{extension}"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Full scan of one raw table stored as ``<data_dir>/<table>.parquet``.

    The declared schema keeps types stable whatever the writer inferred, and
    lets Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_raw_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Load a raw table from CSV files with a header line.

    An empty field is null and a quoted empty field (``""``) is an empty
    string; nothing is trimmed.  Quoted values may hold line breaks, for which
    each file is read by one task; ``line_breaks=False`` lets Spark split large
    files that have none.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .option("header", True)
        .option("multiLine", line_breaks)
        .option("nullValue", NO_TEXT)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


@dataclass(frozen=True)
class RawTables:
    """The four raw tables of one load, as lazy DataFrames."""

    accounts: DataFrame
    subscriptions: DataFrame
    invoices: DataFrame
    exchange_rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(
            accounts=read_raw(spark, data_dir, "raw_accounts"),
            subscriptions=read_raw(spark, data_dir, "raw_subscriptions"),
            invoices=read_raw(spark, data_dir, "raw_invoices"),
            exchange_rates=read_raw(spark, data_dir, "raw_exchange_rates"),
        )

    @classmethod
    def load_csv(cls, spark: SparkSession, csv_dir: str) -> "RawTables":
        def one(table: str) -> DataFrame:
            return read_raw_csv(spark, table_path(csv_dir, table, "csv"), table)

        return cls(
            accounts=one("raw_accounts"),
            subscriptions=one("raw_subscriptions"),
            invoices=one("raw_invoices"),
            exchange_rates=one("raw_exchange_rates"),
        )


def landing_location(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Where a stream should watch for ``table``: (folder, file name pattern).

    A table stored as a folder of Parquet files is watched as that folder; a
    table stored as one ``<table>.parquet`` file is watched in ``data_dir``
    with a pattern matching only that name.
    """
    path = table_path(data_dir, table)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{table}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
