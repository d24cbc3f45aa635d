"""Commit markers of micro-batches.

A micro-batch writes its folders and then a marker file ``_COMMITTED``.  Readers
look only at committed batches; a batch that runs again rewrites its own
folders, so the result does not depend on how often it ran.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^batch=(\d+)$")
MARKER = "_COMMITTED"


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            found.append(int(match.group(1)))
    return sorted(found)


def _mark(spark: SparkSession, directory: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(directory, MARKER)
    fs = path.getFileSystem(conf)
    fs.create(path, True).close()
