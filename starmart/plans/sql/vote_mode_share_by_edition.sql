-- over the star
SELECT edition_year, vote_mode, fact_count,
       fact_count / sum(fact_count) OVER (PARTITION BY edition_year) AS share
FROM (SELECT edition_year, vote_mode, CAST(count(*) AS BIGINT) AS fact_count
      FROM fact_vote GROUP BY edition_year, vote_mode) counted
