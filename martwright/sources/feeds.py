"""The four daily CSV feeds from the web shop."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from martwright.sources.datasets import SCHEMAS, STAGING_TABLE_NAMES
from martwright.sources.schemas import TEXT, with_types


@dataclass(frozen=True)
class Feed:
    """An incoming file, named after its staging table, with the columns of the raw table ``dataset``."""

    dataset: str
    optional_columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the staging table."""
        return STAGING_TABLE_NAMES[self.dataset]

    @property
    def file_name(self) -> str:
        """The name of the CSV file or directory of part files."""
        return f"{self.name}.csv"

    @property
    def required_columns(self) -> list[str]:
        """The columns that must be present in the file."""
        return [
            name
            for name in SCHEMAS[self.dataset].names
            if name not in self.optional_columns
        ]

    @property
    def key(self) -> str:
        """The expected primary key column."""
        return self.required_columns[0]

    @property
    def staging_schema(self) -> StructType:
        """The staging table schema. IDs and dates stay as strings so invalid values can be inspected."""
        schema = SCHEMAS[self.dataset]
        return with_types(
            schema, **{name: TEXT for name in schema.names if name.endswith("_id")}
        )


CUSTOMERS = Feed("shop_customers", optional_columns=("loyalty_points",))
PRODUCTS = Feed("shop_products")
ORDERS = Feed("shop_orders")
CLICKSTREAM = Feed("clickstream")

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, CLICKSTREAM)
