-- Distinct vote rows per roll call by kind, with the motion's date and question.
WITH v AS (SELECT DISTINCT short_name, roll_call_id, vote FROM house_votes),
m AS (SELECT roll_call_id, any_value(vote_date) AS vote_date, any_value(question) AS question FROM house_motions GROUP BY roll_call_id)
SELECT v.roll_call_id, any_value(m.vote_date) AS vote_date, any_value(m.question) AS question,
       count(*) FILTER (WHERE vote IN ('Yea', 'Aye')) AS yes,
       count(*) FILTER (WHERE vote IN ('Nay', 'No')) AS no,
       count(*) FILTER (WHERE vote = 'Present') AS present,
       count(*) FILTER (WHERE vote = 'Not Voting') AS not_voting,
       count(*) FILTER (WHERE vote IS NULL OR vote NOT IN ('Yea', 'Aye', 'Nay', 'No', 'Present', 'Not Voting')) AS other
FROM v LEFT JOIN m USING (roll_call_id) GROUP BY v.roll_call_id
