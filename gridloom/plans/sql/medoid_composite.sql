-- The year of each cell that is closest to all its other years.
WITH cheapest AS (
    SELECT bng_ref, own.year, count(*)::INTEGER AS year_count, own.bands,
        sum(if(own.year = other.year, 0, 1 - list_cosine_similarity(own.vector, other.vector))) AS cost
    FROM complete_rows own JOIN complete_rows other USING (bng_ref)
    GROUP BY bng_ref, own.year, own.bands
    QUALIFY cost <= min(cost) OVER (PARTITION BY bng_ref) + 1e-9
)
SELECT * FROM cheapest
QUALIFY year = max(year) OVER (PARTITION BY bng_ref)
