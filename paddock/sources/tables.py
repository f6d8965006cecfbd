"""Reading the stored racing tables.

Tables live as Parquet under one folder, one sub-path per table
(``<folder>/<table>.parquet`` or ``<folder>/<table>``).  Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paddock.schema import TABLES


# Marks the catalog entries that may be pointed at another folder.
CATALOG_NOTE = "Stored racing table, registered by paddock"


def is_local(path: str) -> bool:
    return "://" not in path and not path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the local disk or any Spark file system."""
    if is_local(path):
        return os.path.exists(path)
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def table_path(folder: str, name: str, spark: SparkSession | None = None) -> str:
    """``<folder>/<name>.parquet`` when it exists, else ``<folder>/<name>``."""
    with_suffix = os.path.join(folder, f"{name}.parquet")
    if is_local(folder):
        found = os.path.exists(with_suffix)
    else:
        found = spark is None or path_exists(spark, with_suffix)
    return with_suffix if found else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table by name, as stored."""
    return spark.read.parquet(table_path(folder, name, spark))


class Tables:
    """Lazy accessor for the tables of one folder: ``t.results``, ``t["races"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def present(self) -> list[str]:
        return [n for n in TABLES if path_exists(self.spark, table_path(self.folder, n, self.spark))]

    def register_views(self, names=None, database: str | None = None) -> None:
        """Expose tables to ``spark.sql`` under their own names.

        With ``database`` set, they are also catalog tables ``<database>.<name>``
        (external Parquet tables over the stored files), so SQL that names
        tables with their schema, such as ``f1.results``, runs unchanged.
        """
        names = names or self.present()
        for name in names:
            self[name].createOrReplaceTempView(name)
        if database:
            register_catalog_tables(self.spark, self.folder, names, database)


def register_catalog_tables(spark: SparkSession, folder: str, names, database: str = "f1") -> None:
    """Catalog entries ``<database>.<table>`` pointing at the stored Parquet files.

    The database itself is placed in the shared work folder.  Only entries
    that this function made are pointed at a new folder, which touches catalog
    metadata and never the files; any other table of that name is an error.
    """
    from paddock.session import shared_dir

    if not spark.catalog.databaseExists(database):
        location = os.path.join(shared_dir(spark), f"catalog-{database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in names:
        path = table_path(folder, name, spark)
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).description != CATALOG_NOTE:
                raise ValueError(f"{qualified} was registered by someone else; it is left as it is")
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.catalog.createTable(qualified, path=path, source="parquet", description=CATALOG_NOTE)


def table_scan(spark: SparkSession, folder: str, name: str, database: str = "f1") -> DataFrame:
    """A stored table read through its schema-qualified catalog name, ``<database>.<name>``."""
    Tables(spark, folder).register_views([name], database)
    return spark.table(f"{database}.{name}")


def results_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The results table as ``f1.results``."""
    return table_scan(spark, folder, "results")


# The table read back by ``results_scan_job``, stated in DuckDB SQL.
RESULTS_SCAN_SQL = "SELECT * FROM results"
