SELECT region, min(person) AS regional_manager, count(DISTINCT person) AS n_managers
FROM raw_people
WHERE region IS NOT NULL
GROUP BY region
