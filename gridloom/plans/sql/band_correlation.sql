-- The covariance and correlation of each two bands.
WITH elements AS (
    SELECT bng_ref, year, unnest(range(64))::INTEGER AS band, unnest(vector) AS x FROM complete_rows
)
SELECT a.band AS band_a, b.band AS band_b,
    count(*) AS row_count,
    covar_samp(a.x, b.x) AS covariance,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM elements a
JOIN elements b ON a.bng_ref = b.bng_ref AND a.year = b.year AND a.band <= b.band
GROUP BY a.band, b.band
HAVING count(*) >= 2
