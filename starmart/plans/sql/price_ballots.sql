SELECT ballot_id, received_at, edition_year, vote_category, vote_mode,
       CAST(CASE
           WHEN vote_category = 2 THEN 0.00
           WHEN edition_year BETWEEN 2013 AND 2015 AND vote_mode IN ('Facebook', 'Instagram') THEN 0.20
           WHEN edition_year BETWEEN 2013 AND 2015 AND vote_mode IN ('TV', 'Phone') THEN 0.50
           WHEN edition_year BETWEEN 2016 AND 2022 AND vote_mode IN ('Facebook', 'Instagram') THEN 0.50
           WHEN edition_year BETWEEN 2016 AND 2022 AND vote_mode IN ('TV', 'Phone') THEN 1.00
       END AS DECIMAL(4, 2)) AS cost
FROM ballots
