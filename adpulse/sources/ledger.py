"""Incremental loading of landing files with a durable ledger as commit point.

A file is loaded at most once.  Each run:

1. reads the ledger (one row per (source_table, file) already loaded, with
   the id of the run that loaded it);
2. picks the landing files not in it;
3. writes their parsed rows, copies collapsed, into a new directory
   ``run=<id>`` of the raw table;
4. appends the new files, with the run id, to the ledger.

Readers only see raw rows whose (file, run) is in the ledger.  A run that
stops after step 3 leaves a directory no reader sees; the next run loads the
same files again under its own id.  Nothing is lost and nothing doubles, and
each run writes one directory instead of one per file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

LEDGER_SCHEMA = "source_table string, file string, lines bigint, run string"
RUN_COLUMN = "run"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except Exception as err:  # a missing ledger means nothing was loaded yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def load_new_files(spark: SparkSession, source_table: str, landing: DataFrame, file_column: str,
                   parse: Callable[[DataFrame], DataFrame], raw_path: str, ledger_path: str,
                   before_ledger_commit: Callable[[], None] | None = None) -> DataFrame:
    """Load the files of one landing table that the ledger does not list yet.

    ``parse`` turns landing rows into raw rows (it must keep
    ``file_column`` and ``line_no``).  Returns the ledger rows of this table.
    """
    run = uuid.uuid4().hex
    ledger = read_ledger(spark, ledger_path).where(F.col("source_table") == source_table)
    new_rows = landing.join(ledger.select(F.col("file").alias(file_column)), file_column, "left_anti")
    # The new-file list reads the ledger it is appended to: pin it first
    # (a reliable checkpoint in the shared checkpoint folder).
    new_files = (new_rows.groupBy(F.col(file_column).alias("file"))
                 .agg(F.countDistinct("line_no").alias("lines"))
                 .select(F.lit(source_table).alias("source_table"), "file", "lines",
                         F.lit(run).alias(RUN_COLUMN))
                 .checkpoint(eager=True))
    if new_files.isEmpty():
        return read_ledger(spark, ledger_path).where(F.col("source_table") == source_table)
    parsed = parse(new_rows.dropDuplicates([file_column, "line_no"]))
    parsed.write.mode("overwrite").parquet(f"{raw_path.rstrip('/')}/{RUN_COLUMN}={run}")
    if before_ledger_commit is not None:
        before_ledger_commit()
    new_files.write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path).where(F.col("source_table") == source_table)


def read_committed(spark: SparkSession, raw_path: str, ledger_path: str, source_table: str,
                   file_column: str) -> DataFrame:
    """The raw rows of committed runs only (one row per loaded line)."""
    committed = (read_ledger(spark, ledger_path).where(F.col("source_table") == source_table)
                 .select(F.col("file").alias(file_column), RUN_COLUMN))
    rows = spark.read.parquet(raw_path)
    return rows.join(committed, [file_column, RUN_COLUMN], "left_semi").drop(RUN_COLUMN)
