"""Raw input tables for the reports, each stored as a ``<name>.parquet`` file or directory.

The data is stored as delivered, without cleaning. Only franchise, department, employee and
document IDs are known to be unique; the other tables may contain duplicate keys or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.filesystem import exists
from martwright.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    conform_to_schema,
    schema_of,
)
from martwright.sources.warehouse import Warehouse

SCHEMAS = {
    # Web events stored as strings, with three timestamp formats and misspelled event types.
    "clickstream": schema_of(
        event_id=TEXT,
        customer_id=TEXT,
        event_type=TEXT,
        page_url=TEXT,
        event_timestamp=TEXT,
        device_type=TEXT,
    ),
    "shop_customers": schema_of(
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        signup_date=TEXT,
        loyalty_points=DOUBLE,
    ),
    "shop_products": schema_of(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        supplier_id=BIGINT,
        cost_price=DOUBLE,
        selling_price=DOUBLE,
    ),
    # One product per order. The status is Paid, Pending, Failed or Refunded, with inconsistent casing.
    "shop_orders": schema_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        order_date=TEXT,
        quantity=BIGINT,
        unit_price=DOUBLE,
        payment_status=TEXT,
    ),
    # Ratings of one to five stars. Anonymous reviews have a null customer_id.
    "product_reviews": schema_of(
        review_id=BIGINT, customer_id=BIGINT, product_id=BIGINT, rating=INT
    ),
    # Data quality issues logged by previous shop loads.
    "data_issues": schema_of(
        run_id=TEXT,
        detected_at=TIME,
        stage=TEXT,
        severity=TEXT,
        target=TEXT,
        issue=TEXT,
        row_count=BIGINT,
    ),
    # Rows from the daily sales files, with prices in whole currency units.
    "daily_sales": schema_of(
        order_id=BIGINT,
        product=TEXT,
        quantity=BIGINT,
        price=BIGINT,
        city=TEXT,
        file_date=DATE,
    ),
    # Trade orders. A negative amount is a credit.
    "order_book": schema_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        customer=TEXT,
        product_id=BIGINT,
        product=TEXT,
        amount=DOUBLE,
        order_date=TEXT,
        status=TEXT,
    ),
    "franchises": schema_of(franchise_id=BIGINT, name=TEXT),
    # Point-of-sale line items. Items from one visit share a timestamp, and walk-ins have a null customer_id.
    "franchise_transactions": schema_of(
        transaction_id=BIGINT,
        franchise_id=BIGINT,
        customer_id=BIGINT,
        product=TEXT,
        date_time=TIME,
        quantity=BIGINT,
        total_price=DOUBLE,
    ),
    # Taxi meter records with no primary key. Distances are in miles.
    "taxi_trips": schema_of(
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        pickup_zip=INT,
        dropoff_zip=INT,
    ),
    "departments": schema_of(department_id=BIGINT, department_name=TEXT, location=TEXT),
    # The mark columns are manually entered training scores out of 100, stored as raw strings.
    "employees": schema_of(
        employee_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        age=INT,
        department_id=BIGINT,
        city=TEXT,
        salary=INT,
        mark_1=TEXT,
        mark_2=TEXT,
        mark_3=TEXT,
    ),
    "documents": schema_of(doc_id=BIGINT, text=TEXT),
}

# Maps raw table names to the staging tables written by a shop load.
STAGING_TABLE_NAMES = {
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_orders": "orders",
    "clickstream": "clickstream",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, falling back to its staging table if ``data_dir`` is the output of a shop load."""
    path = table_path(data_dir, name)
    warehouse = Warehouse(spark, data_dir)
    if (
        name in STAGING_TABLE_NAMES
        and not exists(spark, path)
        and warehouse.has(STAGING_TABLE_NAMES[name])
    ):
        return conform_to_schema(
            warehouse.read(STAGING_TABLE_NAMES[name]), SCHEMAS[name]
        )
    # An explicit schema avoids a schema inference job.
    return spark.read.schema(SCHEMAS[name]).parquet(path)
