SELECT viewer_id, to_timestamp(floor(epoch(cast_at) / 60) * 60) AS window_start,
       CAST(count(DISTINCT ballot_id) AS BIGINT) AS ballots
FROM ballots
WHERE viewer_id IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT ballot_id) > 20
