-- over the star
SELECT edition_year, vote_date, fact_count,
       CAST(income AS DECIMAL(18, 2)) AS income,
       CAST(sum(fact_count) OVER w AS BIGINT) AS cumulative_facts,
       CAST(coalesce(sum(income) OVER w, 0) AS DECIMAL(18, 2)) AS cumulative_income
FROM (SELECT edition_year, vote_date, CAST(count(*) AS BIGINT) AS fact_count, sum(cost) AS income
      FROM star GROUP BY edition_year, vote_date) daily
WINDOW w AS (PARTITION BY edition_year ORDER BY vote_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
