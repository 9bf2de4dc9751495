-- over the star
SELECT CAST(CASE grouping(edition_year, viewer_county, viewer_category)
                WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       edition_year, viewer_county, viewer_category,
       CAST(count(*) AS BIGINT) AS fact_count,
       CAST(sum(cost) AS DECIMAL(18, 2)) AS income
FROM star
GROUP BY ROLLUP (edition_year, viewer_county, viewer_category)
