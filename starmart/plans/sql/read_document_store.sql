WITH parsed AS (
    SELECT doc_id, CAST(body AS JSON) AS j FROM doc_store WHERE json_valid(body)
),
docs AS (
    SELECT doc_id, j FROM parsed
    WHERE json_type(j) = 'OBJECT'
      AND NOT coalesce(json_type(j, '$._deleted') = 'BOOLEAN'
                       AND CAST(json_extract(j, '$._deleted') AS BOOLEAN), false)
)
SELECT doc_id,
       CASE WHEN json_type(j, '$.viewer_sk') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.viewer_sk') AS BIGINT) END AS viewer_sk,
       CASE WHEN json_type(j, '$.viewer_age_group') = 'VARCHAR' THEN json_extract_string(j, '$.viewer_age_group') END AS viewer_age_group,
       CASE WHEN json_type(j, '$.viewer_county') = 'VARCHAR' THEN json_extract_string(j, '$.viewer_county') END AS viewer_county,
       CASE WHEN json_type(j, '$.viewer_category') = 'VARCHAR' THEN json_extract_string(j, '$.viewer_category') END AS viewer_category,
       CASE WHEN json_type(j, '$.participant_sk') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.participant_sk') AS BIGINT) END AS participant_sk,
       CASE WHEN json_type(j, '$.participant_name') = 'VARCHAR' THEN json_extract_string(j, '$.participant_name') END AS participant_name,
       CASE WHEN json_type(j, '$.participant_county') = 'VARCHAR' THEN json_extract_string(j, '$.participant_county') END AS participant_county,
       CASE WHEN json_type(j, '$.timeSK') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.timeSK') AS BIGINT) END AS timeSK,
       CASE WHEN json_type(j, '$.edition_year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.edition_year') AS INTEGER) END AS edition_year,
       CASE WHEN json_type(j, '$.vote_date') = 'VARCHAR' THEN json_extract_string(j, '$.vote_date') END AS vote_date,
       CASE WHEN json_type(j, '$.vote') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.vote') AS INTEGER) END AS vote,
       CASE WHEN json_type(j, '$.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.cost') AS DOUBLE) END AS cost,
       CASE WHEN json_type(j, '$.vote_mode') = 'VARCHAR' THEN json_extract_string(j, '$.vote_mode') END AS vote_mode
FROM docs
