SELECT edition_year, CAST(count(*) AS BIGINT) AS ballot_rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(cast_at) > 3600000000) AS BIGINT)
           AS late_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(cast_at) > 3600000000) / count(*)
           AS late_share,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(cast_at)) / 1000000) AS BIGINT)
           AS max_delay_seconds
FROM ballots GROUP BY edition_year
