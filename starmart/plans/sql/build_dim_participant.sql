-- over the star
SELECT participant_sk, participant_name, participant_county FROM dim_participant
