-- over the star
SELECT edition_year, CAST(count(*) AS BIGINT) AS voters,
       CAST(count(*) FILTER (WHERE edition_year = first_edition) AS BIGINT) AS first_time_voters
FROM (SELECT viewer_id, edition_year,
             min(edition_year) OVER (PARTITION BY viewer_id) AS first_edition
      FROM (SELECT DISTINCT viewer_id, edition_year FROM star) pairs) marked
GROUP BY edition_year
