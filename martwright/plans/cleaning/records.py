"""Clean customers, products and orders. IDs may be already typed or arrive from staging as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit

from martwright.functions.numeric import finite
from martwright.functions.parsing import parse_date
from martwright.functions.text import normalize_city, normalize_email, normalize_name
from martwright.operators.rows import fill_with_mean
from martwright.operators.statistics import profile_columns
from martwright.sources.datasets import SCHEMAS
from martwright.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    conform_to_schema,
    schema_of,
    with_types,
)

UNKNOWN = "Unknown"

_CUSTOMER_SCHEMA = schema_of(
    customer_id=BIGINT, customer_name=TEXT, email=TEXT, city=TEXT, signup_date=DATE
)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalize emails and cities and parse signup dates; ``city_changed`` flags corrected cities."""
    normalized_city = normalize_city(col("city"))
    return conform_to_schema(raw, _CUSTOMER_SCHEMA).withColumns(
        {
            "email": normalize_email(col("email")),
            "city": normalized_city,
            "city_changed": ~col("city").eqNullSafe(normalized_city),
        }
    )


def count_corrected_cities(customers: DataFrame) -> int:
    """Count the clean customers whose city was corrected."""
    return customers.filter("city_changed").count()


def list_city_corrections(raw: DataFrame) -> DataFrame:
    """List each raw city value changed by cleaning, with its normalized value and customer count."""
    city_counts = raw.groupBy(col("city").alias("raw_city")).agg(
        count("*").alias("customers")
    )
    normalized_df = city_counts.select(
        "raw_city", normalize_city(col("raw_city")).alias("city"), "customers"
    )
    return normalized_df.filter(col("raw_city") != col("city")).orderBy(
        desc("customers"), "raw_city"
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Cast IDs and prices to numeric types."""
    return conform_to_schema(raw, SCHEMAS["shop_products"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Cast IDs and parse dates. No orders are dropped; unparseable dates become null."""
    return conform_to_schema(raw, with_types(SCHEMAS["shop_orders"], order_date=DATE))


def profile_records(raw: DataFrame) -> DataFrame:
    """Count non-null values in each customer, product or order column, before and after casting."""
    date_exprs = {
        name: parse_date(col(name))
        for name in ("signup_date", "order_date")
        if name in raw.columns
    }
    numeric_exprs = {
        field.name: finite(field.name)
        for field in raw.schema
        if field.dataType == DOUBLE
    }
    return profile_columns(raw, date_exprs | numeric_exprs)


def impute_customer_fields(customers: DataFrame) -> DataFrame:
    """Drop customers with a null name, title-case names, and impute missing cities and loyalty points.

    Missing points are filled with the mean over all customers, including those with a null name.
    """
    named_customers = fill_with_mean(customers, "loyalty_points").filter(
        col("customer_name").isNotNull()
    )
    return named_customers.select(
        "customer_id",
        normalize_name(col("customer_name")).alias("customer_name"),
        coalesce("city", lit(UNKNOWN)).alias("city"),
        "loyalty_points",
    )
