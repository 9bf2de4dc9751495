SELECT participant_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT county_id) AS BIGINT) AS county_count
FROM performers
GROUP BY participant_name
HAVING count(*) > 1 OR participant_name IS NULL
