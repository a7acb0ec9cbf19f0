-- Unknown vote labels, and every roster label missing from a roll call that occurs in the votes.
WITH roster AS (
  SELECT regexp_replace(full_name, '^﻿', '') AS full_name, state, party,
         split_part(regexp_replace(full_name, '^﻿', ''), ',', 1) || ' (' || party || '-' || state || ')' AS label
  FROM senate_members
), resolved AS (
  SELECT r.full_name, r.state, r.party, v.roll_call_id, v.vote,
         CASE WHEN v.vote IN ('Yea', 'Guilty') THEN 1 WHEN v.vote IN ('Nay', 'Not Guilty') THEN -1 END AS side
  FROM senate_votes v JOIN roster r USING (label)
)
SELECT 'unknown_label' AS kind, label AS item, CAST(NULL AS VARCHAR) AS roll_call_id, count(*) AS count
FROM senate_votes WHERE label NOT IN (SELECT label FROM roster) GROUP BY label
UNION ALL
SELECT 'absent', r.label, c.roll_call_id, 1
FROM (SELECT DISTINCT label FROM roster) r CROSS JOIN (SELECT DISTINCT roll_call_id FROM senate_votes) c
WHERE NOT EXISTS (SELECT 1 FROM senate_votes v WHERE v.label = r.label AND v.roll_call_id = c.roll_call_id)
