-- over the star
SELECT m.viewer_id, m.member_count, u.ballot_rows
FROM (SELECT viewer_id, CAST(count(*) AS BIGINT) AS member_count FROM viewer_members
      GROUP BY viewer_id HAVING count(*) > 1) m
JOIN (SELECT viewer_id, CAST(count(*) AS BIGINT) AS ballot_rows FROM ballots GROUP BY viewer_id) u
  ON u.viewer_id = m.viewer_id
