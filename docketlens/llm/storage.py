"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docketlens.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path in the session's shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet in the shared checkpoint folder, and read from there.

    Later steps neither repeat the work nor lose it with an executor, and Spark knows the table's size, so it decides
    by that whether a join can broadcast it. The folder is the session's; files stay until the session's owner clears it.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, by: Column, rows: int) -> DataFrame:
    """The rows of df with the smallest values of the 64-bit hash by, rows of them at most.

    Rows that can't be among them are left out first, so that tasks send few rows to be compared.
    """
    share = min(1.0, (1.2 * rows + 200) / max(1, df.count()))
    return df.where(by <= F.lit(int(-(2**63) + share * (2**64 - 2**11)))).orderBy(by, *df.columns).limit(rows)
