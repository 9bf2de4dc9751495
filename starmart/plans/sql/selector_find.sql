WITH parsed AS (
    SELECT doc_id, CAST(body AS JSON) AS j FROM doc_store WHERE json_valid(body)
),
docs AS (
    SELECT doc_id, j FROM parsed
    WHERE json_type(j) = 'OBJECT'
      AND NOT coalesce(json_type(j, '$._deleted') = 'BOOLEAN'
                       AND CAST(json_extract(j, '$._deleted') AS BOOLEAN), false)
)
SELECT CASE WHEN json_type(j, '$.vote') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.vote') AS INTEGER) END AS vote,
       CASE WHEN json_type(j, '$.viewer_sk') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.viewer_sk') AS BIGINT) END AS viewer_sk
FROM docs
WHERE json_type(j, '$.edition_year') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(j, '$.edition_year') AS DOUBLE) = 2020
  AND json_type(j, '$.vote_mode') = 'VARCHAR'
  AND json_extract_string(j, '$.vote_mode') = 'Instagram'
