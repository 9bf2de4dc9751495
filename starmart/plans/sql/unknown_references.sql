SELECT 'ballots.viewer_id' AS reference, CAST(viewer_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS row_count
FROM ballots WHERE viewer_id IS NOT NULL AND viewer_id NOT IN (SELECT viewer_id FROM audience WHERE viewer_id IS NOT NULL)
GROUP BY viewer_id
UNION ALL
SELECT 'ballots.edition_year', CAST(edition_year AS BIGINT), CAST(count(*) AS BIGINT)
FROM ballots WHERE edition_year IS NOT NULL AND edition_year NOT IN (SELECT edition_year FROM editions WHERE edition_year IS NOT NULL)
GROUP BY edition_year
UNION ALL
SELECT 'performers.county_id', CAST(county_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM performers WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties WHERE county_id IS NOT NULL)
GROUP BY county_id
UNION ALL
SELECT 'audience.county_id', CAST(county_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM audience WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties WHERE county_id IS NOT NULL)
GROUP BY county_id
UNION ALL
SELECT 'editions.host_county_id', CAST(host_county_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM editions WHERE host_county_id IS NOT NULL AND host_county_id NOT IN (SELECT county_id FROM counties WHERE county_id IS NOT NULL)
GROUP BY host_county_id
UNION ALL
SELECT 'audience.age_group_id', CAST(age_group_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM audience WHERE age_group_id IS NOT NULL AND age_group_id NOT IN (SELECT age_group_id FROM age_bands WHERE age_group_id IS NOT NULL)
GROUP BY age_group_id
