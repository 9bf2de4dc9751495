WITH parsed AS (
    SELECT doc_id, CAST(body AS JSON) AS j FROM doc_store WHERE json_valid(body)
),
docs AS (
    SELECT doc_id, j FROM parsed
    WHERE json_type(j) = 'OBJECT'
      AND NOT coalesce(json_type(j, '$._deleted') = 'BOOLEAN'
                       AND CAST(json_extract(j, '$._deleted') AS BOOLEAN), false)
),
keyed AS (
    SELECT doc_id, j, json_type(j, '$.edition_year') AS kind, json_extract(j, '$.edition_year') AS k
    FROM docs
)
SELECT doc_id AS id, CAST(k AS VARCHAR) AS key_json,
       CASE WHEN json_type(j, '$.vote') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.vote') AS INTEGER) END AS vote,
       CASE WHEN json_type(j, '$.vote_mode') = 'VARCHAR' THEN json_extract_string(j, '$.vote_mode') END AS vote_method,
       CASE WHEN json_type(j, '$.participant_name') = 'VARCHAR' THEN json_extract_string(j, '$.participant_name') END AS participant_name
FROM keyed
WHERE CASE
    WHEN kind IS NULL OR kind = 'NULL' THEN false
    WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(k AS DOUBLE) <> 0
    WHEN kind = 'VARCHAR' THEN length(json_extract_string(j, '$.edition_year')) > 0
    WHEN kind = 'BOOLEAN' THEN CAST(k AS BOOLEAN)
    ELSE true
END
