-- over the star
SELECT viewer_sk, viewer_id, vote_category, viewer_age_group, viewer_county, viewer_category
FROM stage_viewer
