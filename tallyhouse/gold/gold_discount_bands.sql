SELECT
    category, sub_category,
    CASE
        WHEN discount = 0 THEN 'none'
        WHEN discount > 0 AND discount <= 0.2 THEN 'low'
        WHEN discount > 0.2 AND discount <= 0.4 THEN 'medium'
        WHEN discount > 0.4 AND discount <= 1 THEN 'high'
        ELSE 'invalid'
    END AS band,
    count(*) AS n_lines,
    count(*) FILTER (profit < 0) AS loss_lines,
    round(sum(exact_sales), 2)::DOUBLE AS total_sales,
    round(sum(exact_profit), 2)::DOUBLE AS total_profit,
    total_profit / nullif(total_sales, 0) AS margin
FROM typed_lines
GROUP BY category, sub_category, band
