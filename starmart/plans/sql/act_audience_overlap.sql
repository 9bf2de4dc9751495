WITH current AS (
    SELECT * FROM ballots
    QUALIFY row_number() OVER (
        PARTITION BY ballot_id
        ORDER BY received_at DESC NULLS LAST, cast_at DESC NULLS LAST, vote DESC NULLS LAST,
                 vote_mode DESC NULLS LAST, participant_name DESC NULLS LAST,
                 vote_category DESC NULLS LAST, vote_date DESC NULLS LAST,
                 edition_year DESC NULLS LAST, viewer_id DESC NULLS LAST) = 1
), voters AS (
    SELECT DISTINCT participant_name AS act, viewer_id FROM current
    WHERE viewer_id IS NOT NULL AND participant_name IN (SELECT participant_name FROM performers)
), sizes AS (
    SELECT act, count(*) AS voters FROM voters GROUP BY act
), pairs AS (
    SELECT a.act AS act_a, b.act AS act_b, count(*) AS shared
    FROM voters a JOIN voters b ON a.viewer_id = b.viewer_id AND a.act < b.act GROUP BY ALL
)
SELECT act_a, act_b, x.voters AS voters_a, y.voters AS voters_b, shared,
       shared / (x.voters + y.voters - shared) AS overlap
FROM pairs JOIN sizes x ON x.act = act_a JOIN sizes y ON y.act = act_b
