-- over the star
SELECT 'dim_participant' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_participant
UNION ALL SELECT 'dim_time', CAST(count(*) AS BIGINT) FROM dim_time
UNION ALL SELECT 'dim_viewer', CAST(count(*) AS BIGINT) FROM stage_viewer
UNION ALL SELECT 'fact_vote', CAST(count(*) AS BIGINT) FROM fact_vote
UNION ALL SELECT 'vote_quarantine', CAST(count(*) FILTER (WHERE outcome <> 'loaded') AS BIGINT) FROM classified
