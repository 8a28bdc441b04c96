"""Helpers for features that PySpark does not expose in Python. All JVM access lives here."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as Spark's readers resolve it."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full URIs that match a glob pattern, on any file system that Spark can read."""
    file_system, glob_path = _locate(spark, pattern)
    return [
        status.getPath().toUri().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique staging directory in ``parent`` and delete only that directory on exit."""
    path = f"{parent}/staging_{uuid.uuid4().hex}"
    file_system, staging_dir = _locate(spark, path)
    file_system.mkdirs(staging_dir)
    try:
        yield path
    finally:
        file_system.delete(staging_dir, True)


def input_file_listing(df: DataFrame) -> str:
    """Return ``df.inputFiles()`` as a single string, avoiding one Py4J call per file."""
    files = df._jdf.inputFiles()
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.arrayToString(files)


def observed_metrics(executed_df: DataFrame, name: str) -> dict[str, Any]:
    """Return the metrics that ``observe(name, ...)`` collected during a completed action.

    An ``Observation`` object would wait on the listener bus, which drops events under load, and
    would leave the session unserializable, which breaks MLlib models.
    """
    return json.loads(
        executed_df._jdf.queryExecution().observedMetrics().apply(name).json()
    )


def drop_size_estimates(checkpointed_df: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame without the size estimate inherited from its source plan.

    The estimate ignores rows added by ``explode``, so Spark could broadcast a large table. Each
    self-join in a loop also squares it, until planning stalls on numbers with millions of digits.
    """
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    rdd = jdf.queryExecution().analyzed().rdd()
    new_jdf = spark._jsparkSession.internalCreateDataFrame(rdd, jdf.schema(), False)
    return DataFrame(new_jdf, spark)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
