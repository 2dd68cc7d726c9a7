"""Sinks: CSV report export, mart tables with descriptions, and layer views."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.raw import NO_TEXT

# Spark's CSV writer keeps only milliseconds by default; keep microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Raw rows per CSV file, some 30 MB of invoices.
CSV_FILE_ROWS = 250_000


def _csv_writer(df: DataFrame):
    # Values are never trimmed: padding is data the quality checks must see.
    return (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    )


def export_csv(report: DataFrame, path: str, one_file: bool = True) -> None:
    """Write a report as CSV with a header line into the new folder ``path``; null is an empty field.

    Reports per month or plan are small, so they are written as one file; the
    single-partition step runs after the aggregation, never over raw rows.  A
    report that grows with the accounts needs ``one_file=False``: a sorted one
    then becomes files that are sorted and follow each other by name.
    """
    _csv_writer(report.coalesce(1) if one_file else report).mode("errorifexists").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``export_csv``: empty texts, nulls and line breaks come back as they were."""
    return (
        spark.read.schema(schema).option("header", True).option("multiLine", True).option("nullValue", NO_TEXT)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def write_raw_csv(rows: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Write raw rows as CSV (header, microsecond timestamps) into the new folder ``path``.

    A file holds at most ``file_rows`` rows: values may hold line breaks, for which one task
    reads a whole file.
    """
    _csv_writer(rows).option("maxRecordsPerFile", file_rows).mode("errorifexists").csv(path)


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as field metadata; catalogs store them as column comments."""
    return df.select(*[
        F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns
    ])


def new_version_path(root: str, table: str) -> str:
    """A fresh folder for one build of ``table`` under ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{table.replace('.', '/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    table: str,
    root: str,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> str:
    """Rebuild ``table`` from ``df``, replacing what the table shows; returns the data folder.

    Each build is written to a new version folder under ``root``.  Once it is complete, one
    catalog step points the table to it, so the table can be read at any moment and a build
    stopped half-way leaves it as it was.  Only a table whose columns or buckets have changed
    is exchanged in two steps, between which its name is free.  Earlier version folders are
    left in place (nothing is deleted); prune them with the storage's retention policy.

    ``bucket_by=(n, column)`` stores the table in ``n`` buckets by ``column``,
    so later joins and aggregations on that column read it without a shuffle.
    """
    spark = df.sparkSession
    if column_comments:
        df = with_column_comments(df, column_comments)
    path = new_version_path(root, table)
    build = f"{table}__build_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(*bucket_by).sortBy(bucket_by[1])
    writer.saveAsTable(build)
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {build} RENAME TO {table}")
    elif _layout(spark, table) == _layout(spark, build):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_sql_text(path)}'")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {build}")
    else:
        old = f"{table}__old_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
        spark.sql(f"ALTER TABLE {build} RENAME TO {table}")
        spark.sql(f"DROP TABLE {old}")
    properties = dict(properties or {}) | ({"comment": comment} if comment else {})
    if properties:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_pairs(properties)})")
    return path


def _layout(spark: SparkSession, table: str) -> list[tuple]:
    """The table's columns with their types and comments, and its buckets."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    end = next(i for i, row in enumerate(described) if not row["col_name"])
    buckets = [row for row in described[end:] if row["col_name"] in ("Num Buckets", "Bucket Columns", "Sort Columns")]
    return [tuple(row) for row in described[:end] + buckets]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def create_view(spark: SparkSession, name: str, query: str, properties: Mapping[str, str]) -> None:
    """Create or replace a stored view in one catalog step, its properties included."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({_pairs(properties)}) AS {query}")


def _pairs(properties: Mapping[str, str]) -> str:
    return ", ".join(f"'{_sql_text(key)}' = '{_sql_text(value)}'" for key, value in properties.items())


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def publish_views(spark: SparkSession, relations: Mapping[str, DataFrame]) -> None:
    """Expose relations (staging and intermediate layers) as temporary views by name."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
