-- over the star
SELECT m.participant_name, m.member_count, u.ballot_rows
FROM (SELECT participant_name, CAST(count(*) AS BIGINT) AS member_count FROM dim_participant
      GROUP BY participant_name HAVING count(*) > 1) m
JOIN (SELECT participant_name, CAST(count(*) AS BIGINT) AS ballot_rows FROM ballots
      GROUP BY participant_name) u
  ON u.participant_name = m.participant_name
