WITH parsed AS (
    SELECT doc_id, CAST(body AS JSON) AS j FROM doc_store WHERE json_valid(body)
),
docs AS (
    SELECT doc_id, j FROM parsed
    WHERE json_type(j) = 'OBJECT'
      AND NOT coalesce(json_type(j, '$._deleted') = 'BOOLEAN'
                       AND CAST(json_extract(j, '$._deleted') AS BOOLEAN), false)
)
SELECT 'viewer_sk' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_sk') IN ('UBIGINT', 'BIGINT')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_sk') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_sk') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_sk') NOT IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.viewer_sk') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'viewer_age_group' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_age_group') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_age_group') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_age_group') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_age_group') NOT IN ('VARCHAR') AND json_type(j, '$.viewer_age_group') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'viewer_county' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_county') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_county') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_county') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_county') NOT IN ('VARCHAR') AND json_type(j, '$.viewer_county') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'viewer_category' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_category') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_category') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_category') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.viewer_category') NOT IN ('VARCHAR') AND json_type(j, '$.viewer_category') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'participant_sk' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_sk') IN ('UBIGINT', 'BIGINT')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_sk') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_sk') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_sk') NOT IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.participant_sk') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'participant_name' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_name') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_name') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_name') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_name') NOT IN ('VARCHAR') AND json_type(j, '$.participant_name') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'participant_county' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_county') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_county') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_county') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.participant_county') NOT IN ('VARCHAR') AND json_type(j, '$.participant_county') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'timeSK' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.timeSK') IN ('UBIGINT', 'BIGINT')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.timeSK') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.timeSK') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.timeSK') NOT IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.timeSK') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'edition_year' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.edition_year') IN ('UBIGINT', 'BIGINT')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.edition_year') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.edition_year') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.edition_year') NOT IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.edition_year') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'vote_date' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_date') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_date') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_date') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_date') NOT IN ('VARCHAR') AND json_type(j, '$.vote_date') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'vote' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote') IN ('UBIGINT', 'BIGINT')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote') NOT IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.vote') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'cost' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.cost') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.cost') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.cost') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(j, '$.cost') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
UNION ALL
SELECT 'vote_mode' AS field,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_mode') IN ('VARCHAR')) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_mode') = 'NULL') AS BIGINT) AS null_value,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_mode') IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE json_type(j, '$.vote_mode') NOT IN ('VARCHAR') AND json_type(j, '$.vote_mode') <> 'NULL') AS BIGINT) AS wrong_type
FROM docs
