WITH RECURSIVE baskets AS (SELECT count(DISTINCT order_id) AS n FROM basket_contents),
found(order_id, ids) AS (
    SELECT order_id, [product_id] FROM basket_contents
    UNION ALL
    SELECT f.order_id, list_append(f.ids, b.product_id)
    FROM found f JOIN basket_contents b ON b.order_id = f.order_id AND b.product_id > f.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY f.ids, b.product_id) >= (SELECT greatest(5, n / 1000) FROM baskets)
)
SELECT
    array_to_string(ids, '|') AS products,
    len(ids)::INTEGER AS set_size,
    count(*) AS n_orders,
    count(*) / (SELECT n FROM baskets) AS support
FROM found
WHERE len(ids) > 1
GROUP BY ids
