WITH regions AS (SELECT region FROM raw_orders UNION SELECT region FROM raw_people),
figures AS (
    SELECT
        region,
        (SELECT count(DISTINCT person) FROM raw_people p WHERE p.region = r.region) AS n_managers,
        (SELECT min(person) FROM raw_people p WHERE p.region = r.region) AS regional_manager,
        (SELECT count(*) FROM typed_lines l WHERE l.region IS NOT DISTINCT FROM r.region) AS n_lines,
        (
            SELECT round(sum(exact_sales), 2)::DOUBLE
            FROM typed_lines l
            WHERE l.region IS NOT DISTINCT FROM r.region
        ) AS total_sales
    FROM regions r
)
SELECT *, CASE
    WHEN n_managers > 1 THEN 'several_managers'
    WHEN n_managers = 0 THEN 'no_manager'
    WHEN n_lines = 0 THEN 'no_orders'
    ELSE 'ok'
END AS status
FROM figures
