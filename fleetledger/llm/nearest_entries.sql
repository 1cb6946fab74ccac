SELECT vec_id, label, part, piece, entry,
       list_sum(list_transform(piece, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS distance
FROM $1 JOIN $2 USING (part)
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
