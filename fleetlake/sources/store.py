"""Curated table storage: partitioned Snappy Parquet bound to catalog names.

A :class:`TableStore` gives every table a folder below one root and a
configurable name in a database of its own, so jobs write by path and SQL reads
by name.

A table's folder holds numbered versions, each a complete copy.  The current one
is the newest that Spark has marked as committed, and every function here reads
and writes that one.  Creating, replacing and compacting a table write a new
version, so a reader always finds a whole table, and what a stopped job left
behind never counts as one.  Old versions stay until their owner removes them.

Appends go into the current version through Spark's file commit protocol: task
output is staged in hidden folders and published at job commit, so readers never
see rows of an append that failed part way.  Appends are not transactional
against each other; run one writer per table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sources import schemas
from fleetlake.sources.tables import scan_curated

DEFAULT_NAMES = {
    "raw_vehicles_data": "raw_vehicles_data",
    "raw_sensor_data": "raw_sensor_data",
    "vehicles_data": "vehicles_data",
    "sensor_data": "sensor_data",
    "average_time_report": "average_time_report",
}


@dataclass
class TableStore:
    """Where the curated tables live and what they are called.

    Without a ``database`` the store gets one named after its root, so that
    stores never share names.
    """

    root: str
    database: str = ""
    names: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_NAMES))

    def __post_init__(self) -> None:
        if not self.database:
            digest = hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()
            self.database = f"fleet_{digest[:16]}"

    def path(self, key: str) -> str:
        return f"{self.root.rstrip('/')}/{self.names.get(key, key)}"

    def name(self, key: str) -> str:
        return f"`{self.database}`.`{self.names.get(key, key)}`"

    def plain_name(self, key: str) -> str:
        return self.name(key).replace("`", "")

    @property
    def vehicles_path(self) -> str:
        return self.path("vehicles_data")

    @property
    def sensor_path(self) -> str:
        return self.path("sensor_data")

    @property
    def report_path(self) -> str:
        return self.path("average_time_report")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported one)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files below ``path`` (hidden files excluded)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path).select("path").count())


def _prepare(df: DataFrame, schema: T.StructType, partition_by: Sequence[str], laid_out: bool = False) -> DataFrame:
    """Columns in stored order, balanced for writing.

    ``rebalance`` on the partition columns sends each partition value to one
    writer task (one file per value) and lets adaptive execution split a
    value that holds a large share of rows over several tasks.  The shuffle
    starts with the session's partition count so that many small partition
    values are still written by parallel tasks.  Rows that are ``laid_out``
    already, each task holding few partition values, are written where they are.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if laid_out:
        return df.select(*cols)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*cols).hint("rebalance", n, *partition_by)


VERSION = "version-"
COMMITTED = "_SUCCESS"
OWNER = "fleetlake.store"


def current_folder(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of the table at ``table``; None
    if there is none."""
    for name in sorted(list_folders(spark, table), reverse=True):
        if name.startswith(VERSION) and path_exists(spark, f"{table}/{name}/{COMMITTED}"):
            return f"{table}/{name}"
    return None


def _existing(spark: SparkSession, table: str) -> str:
    folder = current_folder(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no committed table at {table}")
    return folder


def _write_version(df: DataFrame, table: str, schema: T.StructType, partition_by: Sequence[str], laid_out: bool = False) -> str:
    """Write a version numbered after all that exist, finished or not."""
    numbers = [int(name[len(VERSION):]) for name in list_folders(df.sparkSession, table) if name.startswith(VERSION)]
    folder = f"{table}/{VERSION}{max(numbers, default=0) + 1:08d}"
    writer = _prepare(df, schema, partition_by, laid_out).write.mode("errorifexists").option("compression", "snappy")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    return folder


def create_table_if_absent(df: DataFrame, path: str, schema: T.StructType,
                           partition_by: Sequence[str], laid_out: bool = False) -> bool:
    """Write ``df`` as a partitioned Snappy Parquet table unless ``path``
    already holds one; an existing table (even an empty one) is left untouched,
    and one whose writing stopped half way is built again.
    Returns whether the table was written."""
    if current_folder(df.sparkSession, path) is not None:
        return False
    _write_version(df, path, schema, partition_by, laid_out)
    return True


def append_by_name(df: DataFrame, path: str, schema: T.StructType,
                   partition_by: Sequence[str]) -> None:
    """Append rows, matching columns by name to the stored layout; partition
    values come from the data, so new partitions appear as needed.  A table
    that does not exist yet is created."""
    folder = current_folder(df.sparkSession, path)
    if folder is None:
        _write_version(df, path, schema, partition_by)
    else:
        (_prepare(df, schema, partition_by).write.mode("append")
         .partitionBy(*partition_by).option("compression", "snappy").parquet(folder))


def overwrite_table(df: DataFrame, path: str, schema: T.StructType,
                    partition_by: Sequence[str] = (), laid_out: bool = False) -> None:
    """Replace a whole table; readers see the old rows until the new ones are complete."""
    _write_version(df, path, schema, partition_by, laid_out)


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType,
                         partition_by: Sequence[str], laid_out: bool = False) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    folder = current_folder(df.sparkSession, path)
    if folder is None:
        _write_version(df, path, schema, partition_by, laid_out)
    else:
        (_prepare(df, schema, partition_by, laid_out).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).option("compression", "snappy").parquet(folder))


def read_curated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a curated table, read with its declared schema."""
    return scan_curated(spark, _existing(spark, path), schema)


def read_if_created(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """As :func:`read_curated`, or None if the table does not exist yet."""
    return read_curated(spark, path, schema) if current_folder(spark, path) else None


def ensure_database(spark: SparkSession, store: TableStore) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}` "
              f"LOCATION '{store.root.rstrip('/')}/_catalog/{store.database}.db'")


def bind_folder(spark: SparkSession, store: TableStore, key: str, schema: T.StructType,
                partition_by: Sequence[str] = (), folder: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> str:
    """External catalog table over one folder (by default the table's current
    version) with its partitions up to date.  Each folder has a table of its
    own, whose name ends with a digest of the folder."""
    ensure_database(spark, store)
    folder = folder or _existing(spark, store.path(key))
    digest = hashlib.sha256(folder.encode()).hexdigest()[:12]
    name = f"`{store.database}`.`{store.names.get(key, key)}_at_{digest}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    given = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{f' OPTIONS ({given})' if given else ''}{parts} "
              f"LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name.replace("`", ""))
    return name


def point_name(spark: SparkSession, store: TableStore, key: str, query: str) -> str:
    """Let ``<database>.<name>`` stand for ``query``.

    The name is a view that is altered in place: it resolves at every moment,
    to what it stood for before or to what it stands for now.
    """
    name = store.name(key)
    root = store.root.rstrip("/")
    if not spark.catalog.tableExists(store.plain_name(key)):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ('{OWNER}' = '{root}') AS {query}")
    owner = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(OWNER)
    if owner != root:
        raise ValueError(f"{name} belongs to another store: {owner}")
    spark.sql(f"ALTER VIEW {name} AS {query}")
    return name


def register_table(spark: SparkSession, store: TableStore, key: str, schema: T.StructType,
                   partition_by: Sequence[str] = (), folder: str | None = None) -> str:
    """Point ``<database>.<name>`` at a table's current version (or at
    ``folder``) and make its partitions visible.  Call it again after loads."""
    return point_name(spark, store, key, f"SELECT * FROM {bind_folder(spark, store, key, schema, partition_by, folder)}")


def register_curated(spark: SparkSession, store: TableStore) -> dict[str, str]:
    """Register whichever curated tables exist."""
    tables = {"vehicles_data": (schemas.VEHICLES_TABLE, schemas.VEHICLES_PARTITIONS),
              "sensor_data": (schemas.SENSOR_TABLE, schemas.SENSOR_PARTITIONS),
              "average_time_report": (schemas.REPORT, ())}
    return {key: register_table(spark, store, key, schema, parts)
            for key, (schema, parts) in tables.items() if current_folder(spark, store.path(key))}


def compact_table(spark: SparkSession, store: TableStore, key: str, schema: T.StructType,
                  partition_by: Sequence[str]) -> str:
    """Rewrite a table's files into fewer, larger ones per partition.

    The result is a new version, to which later loads add; readers by name or
    by path see the old files until it is complete.  ``rebalance`` on the
    partition columns gives each partition one file unless it is large, in which
    case adaptive execution splits it into files of the advisory size.  Returns
    the new version's folder.
    """
    folder = _write_version(read_curated(spark, store.path(key), schema), store.path(key), schema, partition_by)
    register_table(spark, store, key, schema, partition_by)
    return folder
