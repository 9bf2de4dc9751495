-- over the star
SELECT concat_ws('-', CAST(participant_sk AS VARCHAR), CAST(viewer_sk AS VARCHAR),
                 CAST(time_sk AS VARCHAR)) AS id,
       edition_year AS key, vote, vote_mode AS vote_method, participant_name
FROM star WHERE edition_year <> 0
