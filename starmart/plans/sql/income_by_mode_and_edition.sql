-- over the star
SELECT edition_year, vote_mode,
       CAST(count(cost) AS BIGINT) AS priced_facts,
       CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS unpriced_facts,
       CAST(sum(cost) AS DECIMAL(18, 2)) AS income
FROM fact_vote GROUP BY edition_year, vote_mode
