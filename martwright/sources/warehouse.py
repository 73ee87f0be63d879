"""A directory of named Parquet tables.

Each table is stored as a partition, ``<folder>/table=<name>``, because dynamic partition overwrite
commits only after all new files are written. Readers therefore see the previous data during a rebuild,
a failed write changes nothing, and a table can be overwritten with a DataFrame derived from itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.sources.filesystem import entries, exists, full_uri
from martwright.sources.partitioned import replace_partitions
from martwright.sources.schemas import (
    conform_to_schema,
    from_records,
    require_known_columns,
)
from martwright.sources.scratch import create_scratch_dir


class Warehouse:
    """Manages the tables in one directory. Concurrent writes to the same table are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        # Cache the schemas of written tables to avoid a schema inference job on every read.
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Open the warehouse at ``folder``, or if None, create a temporary one that is deleted on application exit."""
        return cls(spark, folder or create_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.folder}/table={name}"

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table."""
        if not self.has(name):
            raise FileNotFoundError(f"no table at {self.path(name)}")
        return self.spark.read.load(
            self.path(name), "parquet", self._written_schemas.get(name)
        )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.replace(name, from_records(self.spark, [], schema))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and read it back."""
        path = self.path(name)
        replace_partitions(
            df.select("*", lit(name).alias("table")), self.folder, "table", [name]
        )
        self._written_schemas[name] = df.schema
        return self.spark.read.load(path, "parquet", df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting to the table's types. Missing columns are null."""
        schema = self.read(name).schema
        require_known_columns(df, schema)
        conform_to_schema(df, schema).write.mode("append").parquet(self.path(name))

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and register it in the session catalog so that it can be queried with SQL."""
        catalog = self.spark.catalog
        catalog.dropTempView(name)
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"the catalog manages a table named {name}, whose data would be lost"
            )
        stored_df = self.replace(name, df)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])
        return catalog.createTable(
            name, full_uri(self.spark, self.path(name)), "parquet", stored_df.schema
        )

    def publish_views(self) -> None:
        """Register every table as a temporary view in this session."""
        for entry in entries(self.spark, self.folder):
            partition_col, _, name = entry.partition("=")
            if partition_col == "table":
                publish_view(name, self.read(name))


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temporary view in this session and return the view. No data is written."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
