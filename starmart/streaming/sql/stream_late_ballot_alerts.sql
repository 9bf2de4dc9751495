SELECT ballot_id, cast_at, first_received,
       CAST(trunc((epoch_us(first_received) - epoch_us(cast_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM (
    SELECT b.ballot_id, min(b.cast_at) AS cast_at, f.first_received
    FROM ballots b
    JOIN (SELECT ballot_id, min(received_at) AS first_received FROM ballots GROUP BY ballot_id) f
      ON f.ballot_id = b.ballot_id AND b.received_at = f.first_received
    GROUP BY b.ballot_id, f.first_received
) firsts
WHERE epoch_us(first_received) - epoch_us(cast_at) > 3600000000
