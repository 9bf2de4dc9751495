-- over the star
SELECT concat_ws('-', CAST(participant_sk AS VARCHAR), CAST(viewer_sk AS VARCHAR),
                 CAST(time_sk AS VARCHAR)) AS _id,
       vote, viewer_sk
FROM star WHERE edition_year = 2020 AND vote_mode = 'Instagram'
