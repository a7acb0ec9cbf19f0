-- Brute force over every pair of senators voting yes or no on a common roll call.
WITH roster AS (
  SELECT regexp_replace(full_name, '^﻿', '') AS full_name, state, party,
         split_part(regexp_replace(full_name, '^﻿', ''), ',', 1) || ' (' || party || '-' || state || ')' AS label
  FROM senate_members
), resolved AS (
  SELECT r.full_name, r.state, r.party, v.roll_call_id, v.vote,
         CASE WHEN v.vote IN ('Yea', 'Guilty') THEN 1 WHEN v.vote IN ('Nay', 'Not Guilty') THEN -1 END AS side
  FROM senate_votes v JOIN roster r USING (label)
), single AS (
  SELECT full_name, roll_call_id, any_value(side) AS side FROM resolved WHERE side IS NOT NULL
  GROUP BY full_name, roll_call_id HAVING count(*) = 1
)
SELECT a.full_name AS senator_a, b.full_name AS senator_b, count(*) AS shared,
       count(*) FILTER (WHERE a.side = b.side) AS agreed,
       CAST(count(*) FILTER (WHERE a.side = b.side) AS DOUBLE) / count(*) AS agreement
FROM single a JOIN single b ON a.roll_call_id = b.roll_call_id AND a.full_name < b.full_name
GROUP BY a.full_name, b.full_name
