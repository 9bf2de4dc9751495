SELECT viewer_id, vote_date, participant_name, vote_category,
       CAST(count(DISTINCT ballot_id) AS BIGINT) AS ballots
FROM ballots
WHERE viewer_id IS NOT NULL AND vote_date IS NOT NULL AND participant_name IS NOT NULL
  AND vote_category IS NOT NULL
GROUP BY viewer_id, vote_date, participant_name, vote_category
HAVING count(DISTINCT ballot_id) >= 2
