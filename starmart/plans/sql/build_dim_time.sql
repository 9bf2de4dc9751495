-- over the star
SELECT time_sk, edition_year, vote_date FROM dim_time
