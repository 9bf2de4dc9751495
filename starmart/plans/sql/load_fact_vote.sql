-- over the star
SELECT 'unresolved_participant' AS check_name,
       CAST(count(*) FILTER (WHERE p_members IS NULL) AS BIGINT) AS flagged_rows FROM classified
UNION ALL SELECT 'ambiguous_participant', CAST(count(*) FILTER (WHERE p_members > 1) AS BIGINT) FROM classified
UNION ALL SELECT 'unresolved_time', CAST(count(*) FILTER (WHERE t_members IS NULL) AS BIGINT) FROM classified
UNION ALL SELECT 'ambiguous_time', CAST(count(*) FILTER (WHERE t_members > 1) AS BIGINT) FROM classified
UNION ALL SELECT 'unresolved_viewer', CAST(count(*) FILTER (WHERE viewer_sk IS NULL) AS BIGINT) FROM classified
UNION ALL SELECT 'too_long', CAST(count(*) FILTER (WHERE too_long) AS BIGINT) FROM classified
UNION ALL SELECT 'repeated_key', CAST(count(*) FILTER (WHERE repeated_key) AS BIGINT) FROM classified
