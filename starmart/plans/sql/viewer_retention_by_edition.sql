-- over the star
, pairs AS (SELECT DISTINCT viewer_id, edition_year FROM star)
SELECT a.edition_year, CAST(count(*) AS BIGINT) AS voters,
       CAST(count(b.viewer_id) AS BIGINT) AS returning,
       count(b.viewer_id) / count(*) AS retention
FROM pairs a
LEFT JOIN pairs b ON b.viewer_id = a.viewer_id AND b.edition_year = a.edition_year + 1
GROUP BY a.edition_year
