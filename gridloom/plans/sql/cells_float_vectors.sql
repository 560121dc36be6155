-- Each current row as a single-precision vector.
SELECT bng_ref, year,
    list_transform(vector, lambda x: coalesce(x::FLOAT, 'NaN'::FLOAT)) AS embedding,
    (64 - list_count(vector))::INTEGER AS missing_bands,
    sqrt(coalesce(list_sum(list_transform(vector, lambda x: x * x)), 0)) AS vector_length
FROM current_rows
