SELECT edition_year, vote_mode, CAST(count(cost) AS BIGINT) AS priced,
       CAST(sum(cost) AS DECIMAL(18, 2)) AS income
FROM (
    SELECT *, CAST(CASE
               WHEN vote_category = 2 THEN 0.00
               WHEN edition_year BETWEEN 2013 AND 2015 AND vote_mode IN ('Facebook', 'Instagram') THEN 0.20
               WHEN edition_year BETWEEN 2013 AND 2015 AND vote_mode IN ('TV', 'Phone') THEN 0.50
               WHEN edition_year BETWEEN 2016 AND 2022 AND vote_mode IN ('Facebook', 'Instagram') THEN 0.50
               WHEN edition_year BETWEEN 2016 AND 2022 AND vote_mode IN ('TV', 'Phone') THEN 1.00
           END AS DECIMAL(4, 2)) AS cost
    FROM (SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ballot_id
            ORDER BY received_at DESC NULLS LAST, cast_at DESC NULLS LAST, vote DESC NULLS LAST,
                     vote_mode DESC NULLS LAST, participant_name DESC NULLS LAST,
                     vote_category DESC NULLS LAST, vote_date DESC NULLS LAST,
                     edition_year DESC NULLS LAST, viewer_id DESC NULLS LAST) AS r
        FROM ballots) ranked
    WHERE r = 1) current
) priced
GROUP BY edition_year, vote_mode
