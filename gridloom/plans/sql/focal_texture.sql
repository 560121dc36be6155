-- Each row against the rows of the eight cells around it.
WITH neighbourhoods AS (
    SELECT own.bng_ref, own.year, other.vector,
        CASE WHEN own.bng_ref <> other.bng_ref THEN 1 - list_cosine_similarity(own.vector, other.vector) END AS distance
    FROM (SELECT *, unnest(range(9)) AS place FROM complete_rows) own
    JOIN complete_rows other ON other.year = own.year
        AND other.easting = own.easting + (place % 3 - 1) * 10 AND other.northing = own.northing + (place // 3 - 1) * 10
),
gathered AS (
    SELECT bng_ref, year, count(distance)::INTEGER AS neighbour_count,
        avg(distance) AS mean_distance, max(distance) AS max_distance, list(vector) AS vectors
    FROM neighbourhoods GROUP BY ALL
)
SELECT * EXCLUDE (vectors),
    list_transform(range(1, 65), lambda band: list_avg(list_transform(vectors, lambda v: v[band]))) AS smoothed
FROM gathered
