WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, postal_code,
        lower(regexp_replace(trim(customer_name, ' '), ' +', ' ', 'g')) AS name
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND trim(customer_name, ' ') <> '' AND trim(postal_code, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM identities a JOIN identities b USING (name, postal_code)
),
reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
