-- A profile of each band in each year.
SELECT year, band::INTEGER AS band,
    count(x) AS value_count,
    count(*) - count(x) AS nodata_count,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    stddev_pop(x) AS stddev_value,
    list(x ORDER BY x NULLS LAST)[(count(x) + 1) // 2] AS median_value
FROM (SELECT year, unnest(range(64)) AS band, unnest(vector) AS x FROM current_rows)
GROUP BY year, band
