"""Writers: queue tables, exports, versioned tables, metric documents and model folders.

Output locations are always arguments. ``shared_output_dir`` derives one from the session's
checkpoint folder, which on a cluster is shared storage every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.session import checkpoint_dir


def shared_output_dir(spark: SparkSession, name: str) -> str:
    """``<base>/tables/<name>``: a shared location for a job's written tables.

    The base is the setting ``spark.docketlens.tables.dir``; set it to keep stream progress, table
    versions and exports from one application to the next. Unset, it is the checkpoint folder,
    which is new for every application.
    """
    base = spark.conf.get("spark.docketlens.tables.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tables/{name}"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; quotes and newlines are escaped and
    leading or trailing whitespace is kept (Spark's CSV writer trims it by default)."""
    writer = (df.write.mode("overwrite").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` (multi-line values allowed)."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers present under ``base`` (folders named ``version=<n>``)."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            out.append(int(name[8:]))
    return sorted(out)


def write_table_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version of the table at ``base``; returns the version's path.

    Earlier versions stay readable; a reader takes the highest complete version.
    """
    spark = df.sparkSession
    versions = table_versions(spark, base)
    path = f"{base.rstrip('/')}/version={(versions[-1] + 1) if versions else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_table_version(spark: SparkSession, base: str) -> DataFrame:
    """The highest version written under ``base``."""
    versions = table_versions(spark, base)
    if not versions:
        raise FileNotFoundError(f"no table versions under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/version={versions[-1]}")


def write_json_document(document: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a one-row frame holding one JSON text column, as one text file."""
    document.coalesce(1).write.mode("overwrite").text(path)


def flatten_json_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON document back as (path, value) rows of its numeric leaves.

    The document is parsed as a map of maps so keys with dots or spaces survive; nested keys
    are joined with '.'.
    """
    text = spark.read.text(path, wholetext=True)
    nested = "map<string, string>"
    top = text.select(F.explode(F.from_json(F.col("value"), nested)).alias("k", "v"))
    leaves = top.select(
        F.col("k"), F.col("v"),
        F.from_json(F.col("v"), "map<string, string>").alias("sub"),
    )
    flat = leaves.filter(F.col("sub").isNull()).select(F.col("k").alias("path"), F.col("v").alias("raw"))
    level2 = leaves.filter(F.col("sub").isNotNull()).select("k", F.explode("sub").alias("k2", "v2"))
    flat2 = level2.filter(F.from_json(F.col("v2"), nested).isNull()).select(
        F.concat_ws(".", "k", "k2").alias("path"), F.col("v2").alias("raw"))
    level3 = level2.select("k", "k2", F.explode(F.from_json(F.col("v2"), nested)).alias("k3", "v3"))
    flat3 = level3.select(F.concat_ws(".", "k", "k2", "k3").alias("path"), F.col("v3").alias("raw"))
    return flat.unionByName(flat2).unionByName(flat3).select(
        "path", F.col("raw").try_cast("double").alias("value")).filter(F.col("value").isNotNull())
