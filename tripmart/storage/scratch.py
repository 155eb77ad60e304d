"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import TripmartError
from tripmart.storage.filesystem import SharedPath

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    folder = SharedPath(
        spark, f"{_shared_root(spark)}/tripmart-{purpose}-{uuid4().hex}"
    )
    folder.mkdir_until_exit()
    return str(folder)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a small aggregate of a large table is broadcast where its estimated size
    would have caused a shuffle join. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.options(**options).parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _TABLE_FOLDERS[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again.

    Only the exact DataFrame objects returned by ``materialize`` are released; others are ignored.
    """
    for table in tables:
        if folder := _TABLE_FOLDERS.pop(table, None):
            SharedPath(table.sparkSession, folder).expire_now()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise TripmartError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
