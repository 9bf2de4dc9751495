-- over the star
SELECT participant_name, min(participant_county) AS participant_county,
       CAST(count(vote) AS BIGINT) AS vote_count
FROM star
WHERE edition_year = 2022 AND participant_county = viewer_county
GROUP BY participant_name
