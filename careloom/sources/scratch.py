"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from careloom.session import checkpoint_dir

# Folders written by `materialize`, by the table that reads them.
_FOLDERS: WeakKeyDictionary = WeakKeyDictionary()


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` as Parquet below the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but readers take only the columns they need, and
    any executor can read the table after another one is lost. The folder is removed when
    the application ends, or by :func:`discard`.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    frame.write.parquet(path)
    files.deleteOnExit(folder)
    table = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = (files, folder)
    return table


def discard(table: DataFrame) -> None:
    """Remove the folder of a table from :func:`materialize` once nothing reads it any more."""
    files, folder = _FOLDERS.pop(table)
    files.delete(folder, True)
