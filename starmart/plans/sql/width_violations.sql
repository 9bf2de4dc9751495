SELECT 'ballots.vote_mode' AS column_name, vote_mode AS value,
       CAST(length(vote_mode) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS row_count
FROM ballots WHERE length(vote_mode) > 10 GROUP BY vote_mode
UNION ALL
SELECT 'ballots.participant_name', participant_name, CAST(length(participant_name) AS INTEGER),
       CAST(count(*) AS BIGINT)
FROM ballots WHERE length(participant_name) > 255 GROUP BY participant_name
UNION ALL
SELECT 'performers.participant_name', participant_name, CAST(length(participant_name) AS INTEGER),
       CAST(count(*) AS BIGINT)
FROM performers WHERE length(participant_name) > 255 GROUP BY participant_name
UNION ALL
SELECT 'counties.county_name', county_name, CAST(length(county_name) AS INTEGER), CAST(count(*) AS BIGINT)
FROM counties WHERE length(county_name) > 50 GROUP BY county_name
UNION ALL
SELECT 'age_bands.age_group_desc', age_group_desc, CAST(length(age_group_desc) AS INTEGER),
       CAST(count(*) AS BIGINT)
FROM age_bands WHERE length(age_group_desc) > 50 GROUP BY age_group_desc
