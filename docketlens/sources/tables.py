"""Typed readers for the case tables.

A table is read from Parquet, or from CSV with a header, and cast by column name onto its
declared schema. CSV columns are read as text first and converted with ``try_cast``, so
Spark never binds a header by position. NaN in a double column becomes NULL, so that a
missing ratio compares like a missing value instead of as the largest double.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.schemas import FACETS, TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table in a folder of tables: ``<dir>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, casting each to its declared type.

    Columns ``df`` lacks become NULL unless listed in ``required``, which raises instead.
    Text columns are converted with ``try_cast``, so an unparseable value is NULL, not an error.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [n for n in required if n.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{name}`")
        if source_types[name] == field.dataType:
            c = src
        elif isinstance(source_types[name], T.StringType):
            c = src.try_cast(field.dataType)
        else:
            c = src.cast(field.dataType)
        cols.append(_nan_to_null(c, field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, fmt: str | None = None, multiline: bool = False) -> DataFrame:
    """Read one table without a schema: Parquet as stored, CSV as header-named text columns."""
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multiline).option("inferSchema", False).csv(path)
        )
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               multiline: bool = False) -> DataFrame:
    """Read a named case table from ``base_dir`` onto its declared schema.

    Spark resolves the path in the cluster's file system, and raises if nothing is there.
    """
    raw = read_raw(spark, table_path(base_dir, name, fmt), fmt, multiline)
    return conform(raw, TABLES[name], required=("case_id",) if name in FACETS else ())


def read_case_sources(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                      multiline: bool = False) -> dict[str, DataFrame]:
    """The five case facets, typed, keyed by table name."""
    return {name: read_table(spark, base_dir, name, fmt, multiline) for name in FACETS}
