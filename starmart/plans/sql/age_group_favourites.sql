-- over the star
SELECT edition_year, viewer_age_group, participant_name, vote_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY edition_year, viewer_age_group
                                 ORDER BY vote_count DESC, participant_name ASC) AS r
    FROM (SELECT edition_year, viewer_age_group, participant_name,
                 CAST(count(vote) AS BIGINT) AS vote_count
          FROM star GROUP BY edition_year, viewer_age_group, participant_name) counted
) ranked
WHERE r = 1
