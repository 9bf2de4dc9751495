-- over the star
SELECT edition_year, viewer_county, participant_county, CAST(count(vote) AS BIGINT) AS vote_count
FROM star GROUP BY edition_year, viewer_county, participant_county
