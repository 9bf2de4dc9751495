-- over the star
SELECT participant_sk, viewer_sk, time_sk, edition_year, vote, cost, vote_mode FROM fact_vote
