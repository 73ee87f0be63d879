"""Basket analysis. A basket is the set of line items that share a franchise, customer and timestamp.

Each basket is summarized in one output row. To handle skew, very large baskets are sorted, aggregated
and formatted in chunks across many tasks, so only the formatted results are merged in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from martwright.functions.collections import array_total, replace_element
from martwright.functions.money import (
    cents_of,
    rate_to_fraction,
    format_money,
    from_cents,
    multiply_rounded,
    to_cents,
)
from martwright.functions.numeric import divide_truncated
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.operators.skew import HotKeys, join_lookup
from martwright.operators.statistics import overall
from martwright.sources.scratch import materialize

BASKET_KEYS = ["franchise_id", "customer_id", "date_time"]

_LINE_SORT_COLUMNS = ["transaction_id", "cents"]
_LINES_PER_CHUNK = 500


def summarize_baskets(
    transactions: DataFrame, large_threshold: float = 100, tax_rate: float = 0.05
) -> DataFrame:
    """Return summary statistics and five formatted price lists for each basket.

    The lists hold the second to fourth prices, all prices with the second set to zero, the prices
    above ``large_threshold``, the prices including tax, and the distinct prices.
    """
    lines = transactions.dropna(subset=BASKET_KEYS).select(
        *BASKET_KEYS, "transaction_id", to_cents("total_price").alias("cents")
    )
    hot_keys = HotKeys.find(lines, BASKET_KEYS)
    summaries = _summarize_chunks(
        _collect_chunk_prices(
            lines.filter(~hot_keys.is_hot).withColumn("part", lit(0))
        ),
        large_threshold,
        tax_rate,
    )
    baskets = summaries.withColumn(
        "unique_prices", _format_prices(sort_array(array_distinct("prices")))
    )
    if hot_keys:
        hot_lines = lines.filter(hot_keys.is_hot)
        hot_summaries = _merge_chunk_summaries(
            _summarize_chunks(chunk_basket_prices(hot_lines), large_threshold, tax_rate)
        )
        unique_prices = chunk_basket_prices(
            hot_lines.withColumn("transaction_id", lit(0)).distinct()
        ).groupBy(*BASKET_KEYS)
        unique_prices = unique_prices.agg(
            _concat_in_chunk_order(_format_prices(col("prices"))).alias("unique_prices")
        )
        baskets = baskets.drop("part", "prices").unionByName(
            hot_summaries.join(unique_prices, BASKET_KEYS)
        )
    return baskets.select(
        *BASKET_KEYS,
        col("count").cast("int").alias("price_count"),
        from_cents("total").alias("total"),
        from_cents(try_divide("total", "count")).alias("mean_price"),
        *(
            from_cents(name).alias(f"{name}_price")
            for name in ("min", "max", "first", "last")
        ),
        *("middle", "replaced", "large", "taxed", "unique_prices"),
    )


def chunk_basket_prices(lines: DataFrame) -> DataFrame:
    """Split each basket's ``prices`` into chunks in transaction order, indexed by a zero-based ``part``."""
    is_priced = col("cents").isNotNull().cast("int")
    numbered = with_partitioned_running_totals(
        lines, BASKET_KEYS, _LINE_SORT_COLUMNS, {"place": is_priced}
    )
    return _collect_chunk_prices(
        numbered.withColumn(
            "part", divide_truncated(col("place") - 1, _LINES_PER_CHUNK)
        )
    )


def count_product_pairs(transactions: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair and compute the pair's ``lift``.

    Only line items with a positive quantity are included. Baskets with identical product sets are
    aggregated before being exploded into pairs.
    """
    lines = (
        transactions.filter(col("quantity") > 0)
        .select(*BASKET_KEYS, "product")
        .dropna()
    )
    baskets = lines.groupBy(*BASKET_KEYS).agg(
        sort_array(collect_set("product")).alias("products")
    )
    itemsets = materialize(baskets.groupBy("products").agg(count("*").alias("baskets")))
    exploded = itemsets.select("*", posexplode("products").alias("place", "product_a"))
    paired_product = explode(F.slice("products", col("place") + 2, size("products")))
    pairs = exploded.withColumn("product_b", paired_product).groupBy(
        "product_a", "product_b"
    )
    pairs = pairs.agg(F.sum("baskets").alias("baskets_both"))
    product_counts = exploded.groupBy("product_a").agg(F.sum("baskets"))
    for side in "ab":
        pairs = join_lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = (
        col("baskets_both").cast("double")
        * overall(itemsets, F.sum("baskets"))
        / lift_denominator
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _collect_chunk_prices(lines: DataFrame) -> DataFrame:
    priced_line = when(col("cents").isNotNull(), struct(*_LINE_SORT_COLUMNS))
    return lines.groupBy(*BASKET_KEYS, "part").agg(
        sort_array(collect_list(priced_line))["cents"].alias("prices")
    )


def _summarize_chunks(
    chunks: DataFrame, large_threshold: float, tax_rate: float
) -> DataFrame:
    prices = col("prices")
    return chunks.withColumns(
        {
            "count": size(prices),
            "total": array_total(prices),
            "min": array_min(prices),
            "max": array_max(prices),
            "first": try_element_at(prices, lit(1)),
            "last": try_element_at(prices, lit(-1)),
            "middle": _format_prices(F.slice(prices, 2, 3)),
            "replaced": _format_prices(
                when(col("part") == 0, replace_element(prices, 1, lit(0))).otherwise(
                    prices
                )
            ),
            "large": _format_prices(
                F.filter(prices, lambda cents: cents > cents_of(large_threshold))
            ),
            "taxed": _format_prices(
                transform(
                    prices,
                    lambda cents: multiply_rounded(
                        cents, 1 + rate_to_fraction(tax_rate)
                    ),
                )
            ),
        }
    )


def _merge_chunk_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*BASKET_KEYS).agg(
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        min_by("first", "part").alias("first"),
        max_by("last", "part").alias("last"),
        min_by("middle", "part").alias("middle"),
        *(
            _concat_in_chunk_order(col(name)).alias(name)
            for name in ("replaced", "large", "taxed")
        ),
    )


def _concat_in_chunk_order(text: Column) -> Column:
    non_empty_chunk = when(text != "", struct("part", text.alias("text")))
    return array_join(sort_array(collect_list(non_empty_chunk))["text"], ",")


def _format_prices(prices: Column) -> Column:
    return array_join(transform(prices, lambda cents: format_money(cents)), ",")
