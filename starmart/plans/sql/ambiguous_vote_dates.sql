-- over the star
SELECT m.vote_date, m.member_count, u.ballot_rows
FROM (SELECT vote_date, CAST(count(*) AS BIGINT) AS member_count FROM time_members
      WHERE vote_date IS NOT NULL GROUP BY vote_date HAVING count(*) > 1) m
JOIN (SELECT vote_date, CAST(count(*) AS BIGINT) AS ballot_rows FROM ballots GROUP BY vote_date) u
  ON u.vote_date = m.vote_date
