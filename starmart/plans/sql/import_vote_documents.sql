WITH documents AS (
    {documents}
),
qualified AS (
    SELECT * FROM documents
    WHERE viewer_sk IS NOT NULL AND participant_name IS NOT NULL
      AND edition_year IN (SELECT edition_year FROM editions)
      AND regexp_full_match(vote_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(vote_date AS DATE) IS NOT NULL
),
keyed AS (
    SELECT doc_id,
           CAST(dense_rank() OVER (ORDER BY participant_name NULLS FIRST, participant_county NULLS FIRST) AS BIGINT) AS participant_sk,
           CAST(dense_rank() OVER (ORDER BY viewer_sk NULLS FIRST, viewer_age_group NULLS FIRST,
                                            viewer_county NULLS FIRST, viewer_category NULLS FIRST) AS BIGINT) AS viewer_sk,
           CAST(dense_rank() OVER (ORDER BY edition_year NULLS FIRST, vote_date NULLS FIRST) AS BIGINT) AS time_sk,
           edition_year, vote, cost, vote_mode
    FROM qualified
)
SELECT * FROM keyed
QUALIFY count(*) OVER (PARTITION BY participant_sk, viewer_sk, time_sk) = 1
