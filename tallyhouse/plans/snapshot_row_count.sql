SELECT state, number::BIGINT AS version, (SELECT count(*) FROM silver_versions WHERE version = holds) AS n_rows
FROM (VALUES ('before', 2, 2), ('target', 1, 1), ('after', 3, 1)) states(state, number, holds)
