-- over the star
SELECT concat_ws('-', CAST(participant_sk AS VARCHAR), CAST(viewer_sk AS VARCHAR),
                 CAST(time_sk AS VARCHAR)) AS _id,
       viewer_sk, viewer_age_group, viewer_county, viewer_category,
       participant_sk, participant_name, participant_county,
       time_sk AS timeSK, edition_year, strftime(vote_date, '%Y-%m-%d') AS vote_date,
       vote, CAST(cost AS DOUBLE) AS cost, vote_mode
FROM star
