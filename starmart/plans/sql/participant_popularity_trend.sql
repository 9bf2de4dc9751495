-- over the star
SELECT participant_name, CAST(count(*) AS BIGINT) AS editions,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE regr_r2(y, x) END AS r2
FROM (SELECT participant_name, CAST(edition_year AS DOUBLE) AS x, CAST(count(*) AS DOUBLE) AS y
      FROM star GROUP BY participant_name, edition_year) points
GROUP BY participant_name
HAVING count(*) >= 3
