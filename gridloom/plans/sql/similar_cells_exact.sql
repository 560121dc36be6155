-- The twenty rows with the greatest cosine to each searchable probe.
WITH searchable AS MATERIALIZED (
    SELECT probe_id, embedding::DOUBLE[] AS embedding
    FROM probe_vectors
    WHERE len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
vectors AS MATERIALIZED (
    SELECT bng_ref, year, vector FROM complete_rows
)
SELECT probe_id, (row_number() OVER best_first)::INTEGER AS match_rank, bng_ref, year, similarity
FROM searchable, LATERAL (
    SELECT bng_ref, year, list_cosine_similarity(embedding, vector) AS similarity
    FROM vectors
    ORDER BY similarity DESC, bng_ref, year
    LIMIT 20
)
WINDOW best_first AS (PARTITION BY probe_id ORDER BY similarity DESC, bng_ref, year)
