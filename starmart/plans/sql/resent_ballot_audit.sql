SELECT ballot_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (viewer_id, edition_year, vote_date, participant_name, vote_category,
                            vote_mode, vote, cast_at)) AS BIGINT) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ballots GROUP BY ballot_id HAVING count(*) >= 2
