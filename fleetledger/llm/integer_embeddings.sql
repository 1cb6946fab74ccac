SELECT vec_id, label, list_transform(embedding, lambda x: floor($1 * x::DOUBLE)::BIGINT) AS vector
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
