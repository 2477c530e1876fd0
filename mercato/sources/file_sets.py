"""Tables whose rows are removed by rewriting only the files that hold them.

A set of tables is a folder of data files and a list of those that are current. A change writes new
files, then a new list; files without a removed row simply stay on it. The list covers all tables
of the set and appears as one file, so a change takes effect for all of them at once or, if it was
stopped, not at all. Files that no list names any more are left for an administrator to clear.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileSet:
    """The current files of the tables under ``root``; ``schemas`` gives each table's columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict) -> None:
        self.spark, self.root, self.schemas = spark, root, schemas
        self.version, self.files = self._latest()

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the latest list, 0 if there is none, and its files by table."""
        try:
            lists = self.spark.read.schema("table_name string, file string, version long").parquet(f"{self.root}/lists")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return 0, {}
        version = lists.agg(F.max("version")).first()[0] or 0
        files: dict[str, list[str]] = {}
        # One entry for each data file.
        for row in lists.where(F.col("version") == version).where("file IS NOT NULL").collect():
            files.setdefault(row.table_name, []).append(row.file)
        return version, files

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.files.get(table, []))

    def _read(self, table: str, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(*files) if files else self.spark.createDataFrame([], self.schemas[table])

    def files_with(self, table: str, rows: DataFrame, key: str) -> list[str]:
        """The current files of a table that hold a row whose ``key`` is among those of ``rows``."""
        files = self.files.get(table, [])
        if not files:
            return []
        held = self._read(table, files).select(key, F.col("_metadata.file_path").alias("file"))
        return [r.file for r in held.join(rows.select(key), key, "left_semi").select("file").distinct().collect()]

    def without(self, table: str, files: list[str], rows: DataFrame, key: str) -> DataFrame:
        """What the given files hold besides the rows whose ``key`` is among those of ``rows``."""
        return self._read(table, files).join(rows.select(key), key, "left_anti")

    def adopt(self, folders: dict[str, str]) -> FileSet:
        """Lists the files of existing tables, which stay where they are."""
        return self._list([(table, file) for table, folder in folders.items() for file in self._files_in(table, folder)])

    def _files_in(self, table: str, folder: str) -> list[str]:
        rows = self.spark.read.schema(self.schemas[table]).parquet(folder)
        return [r.file for r in rows.select(F.col("_metadata.file_path").alias("file")).distinct().collect()]

    def commit(self, added: dict[str, DataFrame], dropped: dict[str, list[str]] | None = None) -> FileSet:
        """Writes the ``added`` rows of each table and lists them in place of the ``dropped`` files; returns the new state."""
        entries = [(t, f) for t, files in self.files.items() for f in files if f not in set((dropped or {}).get(t, []))]
        for table, rows in added.items():
            folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
            rows.write.parquet(folder)
            entries += [(table, file) for file in self._files_in(table, folder)]
        return self._list(entries)

    def _list(self, entries: list[tuple[str, str]]) -> FileSet:
        # An existing list of this number is an error: another change came first.
        names = self.spark.createDataFrame(entries or [(None, None)], "table_name string, file string")
        names.coalesce(1).write.parquet(f"{self.root}/lists/version={self.version + 1}")
        return FileSet(self.spark, self.root, self.schemas)
