-- over the star
SELECT participant_name, CAST(count(*) AS BIGINT) AS fact_count,
       CAST(count(vote) AS BIGINT) AS vote_count,
       CAST(avg(vote) AS DOUBLE) AS mean_vote,
       CAST(count(DISTINCT viewer_id) AS BIGINT) AS supporters,
       CAST(count(DISTINCT edition_year) AS BIGINT) AS editions
FROM star GROUP BY participant_name
