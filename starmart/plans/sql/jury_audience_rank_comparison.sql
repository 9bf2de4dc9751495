-- over the star
SELECT edition_year, participant_name, audience_points, jury_points,
       CAST(audience_rank AS INTEGER) AS audience_rank, CAST(jury_rank AS INTEGER) AS jury_rank,
       CAST(audience_rank - jury_rank AS INTEGER) AS rank_gap
FROM (
    SELECT *,
           rank() OVER (PARTITION BY edition_year ORDER BY audience_points DESC) AS audience_rank,
           rank() OVER (PARTITION BY edition_year ORDER BY jury_points DESC) AS jury_rank
    FROM (SELECT edition_year, participant_name,
                 CAST(coalesce(sum(vote) FILTER (WHERE viewer_category = 'audience'), 0) AS BIGINT)
                     AS audience_points,
                 CAST(coalesce(sum(vote) FILTER (WHERE viewer_category = 'experts jury'), 0) AS BIGINT)
                     AS jury_points
          FROM star GROUP BY edition_year, participant_name) points
) ranked
