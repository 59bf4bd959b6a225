"""Lake table access: declared-schema reads, partitioned writes, atomic snapshots.

A table is a Parquet folder (or a single Parquet file) named ``<name>.parquet`` under a lake
folder. Reads always apply the declared schema so that an all-null column or a new file with a
drifted type cannot change the plan.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk import schemas
from payrisk.operators.scoring import typed_records


# Ids and card tokens are random hexadecimal text: Snappy leaves it as it is, Zstandard halves it.
COMPRESSION = "zstd"


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read one lake table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(lake_dir, name))


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed bronze transactions, Parquet or the JSON lines written by stream delivery.

    JSON lines that can't be read become all-null rows, which keeps the count of delivered messages
    intact for the stage report; ``read_delivered_json`` keeps their text.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.LANDED_BRONZE).parquet(path)
    if fmt == "json":
        return read_delivered_json(spark, path).drop("corrupt_text")
    raise ValueError(f"unsupported bronze format: {fmt}")


def read_delivered_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed bronze rows from JSON lines, with the text of each line that can't be read in ``corrupt_text``."""
    declared = {field.name: field.dataType for field in schemas.LANDED_BRONZE}
    return typed_records(spark.read.text(path).withColumnRenamed("value", "text"), declared)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
                 ) -> DataFrame:
    """Read a Parquet table as a file stream: a folder, or one file through a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    clean = path.rstrip("/")
    if _is_single_file(spark, clean):
        parent, base = posixpath.split(clean)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(clean)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path)


def write_table(df: DataFrame, path: str, partition_by: tuple = (), dynamic: bool = False) -> None:
    """Overwrite a table; with ``dynamic`` only the partitions present in ``df`` are replaced.

    The rebalance hint lets adaptive execution cut a large day into several evenly sized files
    instead of one task per partition value.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    if dynamic:
        replace_partitions(df, path, partition_by)
    else:
        df.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "static").parquet(
            path, partitionBy=list(partition_by) or None)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple) -> None:
    """Replace the partitions present in ``df``, whose rows should lie together by partition already."""
    df.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return what was written, so that later steps don't compute it again."""
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- snapshots: readers never see half-written data -------------------------------------

CATALOG = "_catalog"


def write_version(df: DataFrame, root: str, name: str, partition_by: tuple = ()) -> tuple[str, str, str]:
    """Write ``df`` as a new immutable version of table ``name``, which no reader sees until
    ``register_versions`` gets the returned name, version and path."""
    root = root.rstrip("/")
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{root}/{name}/version={version}"
    write_table(df, path, partition_by)
    return name, version, path


def register_versions(spark: SparkSession, root: str, versions: list[tuple[str, str, str]]) -> None:
    """Make written versions current, all at once: their catalog rows are one file, appended by one
    job commit, so a reader sees either the old tables or the new ones, never a mix."""
    entry = spark.createDataFrame(versions, "table string, version string, path string")
    entry.withColumn("committed_at", F.current_timestamp()).coalesce(1) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/{CATALOG}")


def write_partition_versions(df: DataFrame, root: str, name: str, column: str) -> list[tuple[str, str, str]]:
    """Write ``df`` as new versions of single partitions of table ``name``: an entry for each value of
    ``column``. Readers see them, all at once, after ``register_versions``."""
    _, version, path = write_version(df, root, name, (column,))
    values = df.sparkSession.read.parquet(path).select(F.col(column).cast("string").alias("v")).distinct().collect()
    return [(f"{name}/{column}={row['v']}", version, f"{path}/{column}={row['v']}") for row in values]


def partition_paths(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The current folder of each partition of a table that is versioned by partition."""
    catalog = _catalog(spark, root)
    if catalog is None:
        return {}
    rows = catalog.filter(F.startswith("table", F.lit(f"{name}/"))).groupBy("table").agg(F.max_by("path", "version").alias("path"))
    return {row["table"]: row["path"] for row in rows.collect()}


def read_partitions(spark: SparkSession, root: str, name: str, schema: T.StructType, paths: dict[str, str]) -> DataFrame:
    """The rows of the given partitions. Filters on the partition column choose folders."""
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/{name}")
    return reader.parquet(*paths.values()).select(*schema.fieldNames())


def publish_snapshot(df: DataFrame, root: str, name: str, partition_by: tuple = ()) -> str:
    """Write ``df`` as a new version of table ``name``, register it and return its path."""
    version = write_version(df, root, name, partition_by)
    register_versions(df.sparkSession, root, [version])
    return version[2]


def read_existing(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _catalog(spark: SparkSession, root: str) -> DataFrame | None:
    return read_existing(spark, f"{root.rstrip('/')}/{CATALOG}")


def snapshot_path(spark: SparkSession, root: str, name: str) -> str | None:
    catalog = _catalog(spark, root)
    if catalog is None:
        return None
    return catalog.filter(F.col("table") == name).agg(F.max_by("path", "version")).first()[0]


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = snapshot_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)
