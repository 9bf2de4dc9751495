SELECT CAST(extract(hour FROM timezone('UTC', cast_at)) AS INTEGER) AS hour, vote_mode,
       CAST(count(*) AS BIGINT) AS ballots
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ballot_id
        ORDER BY received_at DESC NULLS LAST, cast_at DESC NULLS LAST, vote DESC NULLS LAST,
                 vote_mode DESC NULLS LAST, participant_name DESC NULLS LAST,
                 vote_category DESC NULLS LAST, vote_date DESC NULLS LAST,
                 edition_year DESC NULLS LAST, viewer_id DESC NULLS LAST) AS r
    FROM ballots
) ranked
WHERE r = 1
GROUP BY 1, 2
