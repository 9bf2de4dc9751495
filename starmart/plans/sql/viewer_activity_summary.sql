-- over the star
SELECT viewer_id, CAST(count(*) AS BIGINT) AS fact_count,
       CAST(count(DISTINCT edition_year) AS BIGINT) AS editions,
       min(vote_date) AS first_vote_date, max(vote_date) AS last_vote_date,
       CAST(sum(cost) AS DECIMAL(18, 2)) AS spend
FROM star GROUP BY viewer_id
