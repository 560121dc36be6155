-- Half the mean squared difference between each row and those some way east and north of it.
WITH lags AS (
    SELECT *, unnest([10, 20, 40, 80, 160, 320]) AS lag_m FROM complete_rows
)
SELECT own.chunk_ref, own.year, lag_m,
    count(*) AS pair_count,
    avg(pow(list_distance(own.vector, other.vector), 2)) / 2 AS semivariance
FROM (SELECT *, unnest([lag_m, 0]) AS east, unnest([0, lag_m]) AS north FROM lags) own
JOIN complete_rows other
    ON other.year = own.year AND other.easting = own.easting + east AND other.northing = own.northing + north
GROUP BY ALL
