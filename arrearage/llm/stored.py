"""Tables that an operator stores in the cluster's shared folder to cut its lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from arrearage.sources.storage import storage_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, under the session's shared folder."""
    return f"{storage_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and return the stored copy: lost executors reread it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
