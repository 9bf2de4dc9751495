SELECT ballot_id, viewer_id, edition_year, vote_date, participant_name, vote_category, vote_mode,
       vote, cast_at, received_at
FROM ballots
