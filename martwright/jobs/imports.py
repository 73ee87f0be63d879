"""Import source files into the raw tables used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.statistics import profile_columns
from martwright.sources.csv_files import read_csv_as_strings
from martwright.sources.datasets import SCHEMAS, table_path
from martwright.sources.json_files import read_json
from martwright.sources.parquet_files import write_parquet
from martwright.sources.schemas import conform_to_schema
from martwright.sources.warehouse import Warehouse
from martwright.sources.workbooks import read_workbooks

FORMATS = ("csv", "json", "xlsx")


def import_table(
    spark: SparkSession,
    name: str,
    source: str,
    data_dir: str,
    file_format: str = "csv",
    sheet: str | None = None,
) -> DataFrame:
    """Overwrite a raw table from the files at ``source``, and return the non-null count per column.

    For Excel workbooks, ``sheet`` defaults to the table name.
    """
    schema = SCHEMAS[name]
    match file_format:
        case "csv":
            df = conform_to_schema(
                _normalize_column_names(read_csv_as_strings(spark, source), schema),
                schema,
            )
        case "json":
            df = read_json(spark, source, schema)
        case "xlsx":
            df = read_workbooks(spark, source, sheet or name, schema)
        case _:
            raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    profile = profile_columns(write_parquet(df, table_path(data_dir, name)))
    return profile.drop("raw_non_null").withColumnRenamed(
        "typed_non_null", "filled_count"
    )


def import_workbooks(
    warehouse: Warehouse, table: str, input_dir: str, sheet: str, schema: StructType
) -> DataFrame:
    """Overwrite a table with ``sheet`` from each workbook in ``input_dir``, using ``schema``, and read it back."""
    return warehouse.replace(
        table, read_workbooks(warehouse.spark, input_dir, sheet, schema)
    )


def _normalize_column_names(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns to match the schema: ``totalPrice`` and ``Total Price`` both map to ``total_price``."""

    def normalize(name: str) -> str:
        return "".join(filter(str.isalnum, name)).lower()

    canonical_names = {normalize(name): name for name in schema.names}
    return df.toDF(
        *(canonical_names.get(normalize(column), column) for column in df.columns)
    )
