-- Rows per vote value, null included.
SELECT vote, count(*) AS rows FROM house_votes GROUP BY vote
