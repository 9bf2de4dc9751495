-- over the star
SELECT edition_year, outcome, CAST(count(*) AS BIGINT) AS ballot_rows
FROM classified GROUP BY edition_year, outcome
