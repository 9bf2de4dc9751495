-- The star restated in SQL: dimensions numbered 1..N in natural-key order
-- (NULLs first), strict lookups (participant by name, time by date alone,
-- viewer by id and category), the tariff, the checks and the loaded facts.
WITH
dim_participant AS (
    SELECT CAST(row_number() OVER (ORDER BY p.participant_name ASC NULLS FIRST,
                                            c.county_name ASC NULLS FIRST) AS BIGINT) AS participant_sk,
           p.participant_name,
           c.county_name AS participant_county
    FROM performers p
    JOIN counties c ON p.county_id = c.county_id
),
time_members AS (
    SELECT DISTINCT edition_year, vote_date
    FROM ballots
    WHERE edition_year IN (SELECT edition_year FROM editions)
),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY edition_year ASC NULLS FIRST,
                                            vote_date ASC NULLS FIRST) AS BIGINT) AS time_sk,
           edition_year, vote_date
    FROM time_members
),
viewer_members AS (
    SELECT v.viewer_id, v.vote_category,
           a.age_group_desc AS viewer_age_group,
           c.county_name AS viewer_county,
           CASE v.vote_category WHEN 1 THEN 'audience' WHEN 2 THEN 'experts jury' END AS viewer_category
    FROM (SELECT DISTINCT viewer_id, vote_category FROM ballots WHERE viewer_id IS NOT NULL) v
    JOIN audience au ON au.viewer_id = v.viewer_id
    JOIN age_bands a ON a.age_group_id = au.age_group_id
    JOIN counties c ON c.county_id = au.county_id
),
stage_viewer AS (
    SELECT CAST(row_number() OVER (ORDER BY viewer_id ASC NULLS FIRST,
                                            vote_category ASC NULLS FIRST) AS BIGINT) AS viewer_sk,
           viewer_id, vote_category, viewer_age_group, viewer_county, viewer_category
    FROM viewer_members
),
participant_lookup AS (
    SELECT participant_name, count(*) AS members, min(participant_sk) AS participant_sk
    FROM dim_participant GROUP BY participant_name
),
time_lookup AS (
    SELECT vote_date, count(*) AS members, min(time_sk) AS time_sk, min(edition_year) AS member_year
    FROM dim_time GROUP BY vote_date
),
resolved AS (
    SELECT b.*,
           pl.members AS p_members,
           CASE WHEN pl.members = 1 THEN pl.participant_sk END AS participant_sk,
           tl.members AS t_members,
           CASE WHEN tl.members = 1 THEN tl.time_sk END AS time_sk,
           CASE WHEN tl.members = 1 THEN tl.member_year END AS member_year,
           sv.viewer_sk,
           (coalesce(length(b.vote_mode) > 10, false)
            OR coalesce(length(b.participant_name) > 255, false)) AS too_long,
           CAST(CASE
               WHEN b.vote_category = 2 THEN 0.00
               WHEN b.edition_year BETWEEN 2013 AND 2015 AND b.vote_mode IN ('Facebook', 'Instagram') THEN 0.20
               WHEN b.edition_year BETWEEN 2013 AND 2015 AND b.vote_mode IN ('TV', 'Phone') THEN 0.50
               WHEN b.edition_year BETWEEN 2016 AND 2022 AND b.vote_mode IN ('Facebook', 'Instagram') THEN 0.50
               WHEN b.edition_year BETWEEN 2016 AND 2022 AND b.vote_mode IN ('TV', 'Phone') THEN 1.00
           END AS DECIMAL(4, 2)) AS cost,
           (coalesce(pl.members = 1, false) AND coalesce(tl.members = 1, false)
            AND sv.viewer_sk IS NOT NULL) AS all_resolved
    FROM ballots b
    LEFT JOIN participant_lookup pl ON pl.participant_name = b.participant_name
    LEFT JOIN time_lookup tl ON tl.vote_date = b.vote_date
    LEFT JOIN stage_viewer sv ON sv.viewer_id = b.viewer_id AND sv.vote_category = b.vote_category
),
triples AS (
    SELECT participant_sk AS t_participant_sk, viewer_sk AS t_viewer_sk, time_sk AS t_time_sk,
           count(*) AS n_all,
           count(*) FILTER (WHERE NOT too_long) AS n_clean
    FROM resolved WHERE all_resolved
    GROUP BY participant_sk, viewer_sk, time_sk
),
classified AS (
    SELECT r.*,
           (r.all_resolved AND coalesce(t.n_all, 0) > 1) AS repeated_key,
           CASE
               WHEN r.p_members IS NULL THEN 'unresolved_participant'
               WHEN r.p_members > 1 THEN 'ambiguous_participant'
               WHEN r.t_members IS NULL THEN 'unresolved_time'
               WHEN r.t_members > 1 THEN 'ambiguous_time'
               WHEN r.viewer_sk IS NULL THEN 'unresolved_viewer'
               WHEN r.too_long THEN 'too_long'
               WHEN coalesce(t.n_clean, 0) > 1 THEN 'repeated_key'
               ELSE 'loaded'
           END AS outcome
    FROM resolved r
    LEFT JOIN triples t
      ON t.t_participant_sk = r.participant_sk AND t.t_viewer_sk = r.viewer_sk
     AND t.t_time_sk = r.time_sk
),
fact_vote AS (
    SELECT participant_sk, viewer_sk, time_sk, member_year AS edition_year, vote, cost, vote_mode
    FROM classified WHERE outcome = 'loaded'
),
star AS (
    SELECT f.*, p.participant_name, p.participant_county,
           v.viewer_id, v.vote_category, v.viewer_age_group, v.viewer_county, v.viewer_category,
           t.vote_date
    FROM fact_vote f
    JOIN dim_participant p ON p.participant_sk = f.participant_sk
    JOIN stage_viewer v ON v.viewer_sk = f.viewer_sk
    JOIN dim_time t ON t.time_sk = f.time_sk
)
