"""DuckDB reference SQL for the daily sales feed."""

FILE_VALIDATION_RESULTS = """
SELECT file_date, count(*) AS row_count,
       5 * count(*) - count(order_id) - count(nullif(product, '')) - count(quantity) - count(price)
           - count(nullif(city, '')) AS null_cells,
       count(*) FILTER (price < 0) AS negative_prices,
       if(null_cells > 0, 'null values', if(negative_prices > 0, 'negative prices', 'passed')) AS verdict
FROM daily_sales GROUP BY file_date
"""
