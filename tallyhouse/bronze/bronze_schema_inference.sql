SELECT
    file_name, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(value) = count(try_cast(value AS INTEGER))
            FILTER (regexp_full_match(value, '[+-]?[0-9]+')) THEN 'int'
        WHEN count(value) = count(try_cast(value AS BIGINT))
            FILTER (regexp_full_match(value, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS filled_values,
    count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS leading_zero_values
FROM bronze_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
GROUP BY ALL
