"""Run-level settings resolved once per job from the Spark session.

* The run date (``as_of``) replaces the wall clock: it ends the month
  calendar, anchors "the last three months" and picks the current month.
  It comes from the caller, else from the session setting
  ``spark.tidemark.runDate``, else from ``DEFAULT_RUN_DATE``.  A job never
  reads the clock, so a rerun with the same inputs stores the same rows.
* Durable state (stream checkpoints, lineage cuts, merge targets) lives
  under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import SparkSession

RUN_DATE_CONF = "spark.tidemark.runDate"
# Run date used when neither the caller nor the session names one.
DEFAULT_RUN_DATE = dt.date(2025, 12, 15)
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def run_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    if as_of is None:
        as_of = spark.conf.get(RUN_DATE_CONF, None) or DEFAULT_RUN_DATE
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    The cluster names it in ``spark.checkpoint.dir``.  A local session that
    names none keeps its state under its warehouse folder; on a cluster that
    folder may lie on one machine's disk, so there the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/_tidemark_state"
    return root.rstrip("/")


def table_root(spark: SparkSession, database: str) -> str:
    """The folder for the tables of ``database``, in the session's warehouse.

    Unless it is set, the warehouse is a folder where the job was started, which the
    executors may not see.  If they are processes of their own, which those of a
    ``local-cluster`` are too, the tables go under the shared folder.
    """
    warehouse = spark.conf.get(WAREHOUSE_CONF).rstrip("/")
    if _is_start_folder(spark, warehouse) and not re.match(r"local(\[|$)", spark.sparkContext.master):
        warehouse = f"{shared_root(spark)}/tables"
    return f"{warehouse}/{database}"


def _is_start_folder(spark: SparkSession, warehouse: str) -> bool:
    """Whether the warehouse is Spark's default; the job may have changed its folder since it started."""
    if spark.sparkContext.getConf().contains(WAREHOUSE_CONF):
        return warehouse == f"file:{os.getcwd()}/spark-warehouse"
    return warehouse.startswith("file:") and warehouse.endswith("/spark-warehouse")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, job: str = "lineage"):
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    The result no longer depends on the plan that produced it: it survives
    the loss of the executors that computed it, and values that depend on
    evaluation order (such as partition ids) are fixed once.  Columnar
    Parquet is much cheaper to write and read than a row checkpoint.  The
    folder is new for every call and is left in place (the library deletes
    nothing); expire it with the storage's retention policy.
    """
    spark = df.sparkSession
    path = new_state_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
