-- The Getis-Ord Gi* score of the mean change in each 100 m square.
WITH squares AS (
    SELECT left(bng_ref, 5) || substr(bng_ref, 7, 3) AS square_ref, year, easting // 100 AS x, northing // 100 AS y,
        avg(distance) AS mean_change
    FROM year_pairs GROUP BY ALL
),
years AS (
    SELECT year, count(*) AS n, avg(mean_change) AS m, stddev_pop(mean_change) AS s FROM squares GROUP BY year
),
neighbourhoods AS (
    SELECT own.square_ref, own.year, own.mean_change, count(*) AS w, sum(other.mean_change) AS t
    FROM squares own
    JOIN squares other ON own.year = other.year AND abs(own.x - other.x) <= 1 AND abs(own.y - other.y) <= 1
    GROUP BY ALL
)
SELECT square_ref, year, mean_change,
    CASE WHEN s > 0 AND w < n THEN (t - w * m) / (s * sqrt(w * (n - w) / (n - 1))) END AS z_score,
    coalesce(z_score > 1.96, false) AS hot
FROM neighbourhoods JOIN years USING (year)
