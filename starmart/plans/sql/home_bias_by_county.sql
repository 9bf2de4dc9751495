-- over the star
SELECT edition_year, viewer_county, CAST(count(*) AS BIGINT) AS fact_count,
       CAST(count(*) FILTER (WHERE participant_county = viewer_county) AS BIGINT) AS home_facts,
       count(*) FILTER (WHERE participant_county = viewer_county) / count(*) AS home_share
FROM star GROUP BY edition_year, viewer_county
