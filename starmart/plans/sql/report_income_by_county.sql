-- over the star
SELECT edition_year, viewer_county, viewer_category,
       CAST(round(sum(cost), 2) AS DECIMAL(18, 2)) AS income
FROM star WHERE edition_year IN (2013, 2019)
GROUP BY edition_year, viewer_county, viewer_category
