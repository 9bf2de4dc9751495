-- over the star
SELECT edition_year, CAST(rank AS INTEGER) AS rank, participant_name, vote_count
FROM (
    SELECT edition_year, participant_name, vote_count,
           row_number() OVER (PARTITION BY edition_year
                              ORDER BY vote_count DESC, participant_name ASC) AS rank
    FROM (SELECT edition_year, participant_name, CAST(count(vote) AS BIGINT) AS vote_count
          FROM star WHERE viewer_category = 'audience'
          GROUP BY edition_year, participant_name) counted
) ranked
WHERE rank <= 10
