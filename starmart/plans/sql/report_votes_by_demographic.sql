-- over the star
SELECT edition_year, viewer_age_group, viewer_county, CAST(count(vote) AS BIGINT) AS vote_count
FROM star GROUP BY edition_year, viewer_age_group, viewer_county
