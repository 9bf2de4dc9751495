SELECT to_timestamp(floor(epoch(cast_at) / 60) * 60) AS window_start, vote_mode,
       CAST(count(DISTINCT ballot_id) AS BIGINT) AS ballots
FROM ballots
WHERE epoch_us(received_at) - epoch_us(cast_at) <= 600000000
GROUP BY 1, 2
