SELECT
    'silver_orders_enriched' AS table_name,
    count(*) AS n_rows,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales,
    round(sum(exact_profit), 2)::DOUBLE AS total_profit
FROM typed_lines
UNION ALL
SELECT
    'gold_sales_by_category', count(*),
    sum(total_sales::DECIMAL(38, 2))::DOUBLE, sum(total_profit::DECIMAL(38, 2))::DOUBLE
FROM gold_sales_by_category
UNION ALL
SELECT
    'gold_regional_performance', count(*),
    sum(total_sales::DECIMAL(38, 2))::DOUBLE, sum(total_profit::DECIMAL(38, 2))::DOUBLE
FROM gold_regional_performance
