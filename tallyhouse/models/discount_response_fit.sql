SELECT
    category, sub_category,
    count(*) AS n_lines,
    regr_intercept(quantity, discount) AS intercept,
    regr_slope(quantity, discount) AS slope,
    corr(quantity, discount) ** 2 AS r_squared
FROM typed_lines
WHERE discount BETWEEN 0 AND 1 AND quantity >= 1
GROUP BY category, sub_category
HAVING count(*) >= 30 AND count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1
