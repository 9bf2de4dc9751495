SELECT viewer_id, vote_date, participant_name, vote_category, CAST(count(*) AS BIGINT) AS row_count
FROM ballots
GROUP BY viewer_id, vote_date, participant_name, vote_category
HAVING count(*) > 1 OR viewer_id IS NULL OR vote_date IS NULL
    OR participant_name IS NULL OR vote_category IS NULL
