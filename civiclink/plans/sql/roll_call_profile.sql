-- The long-form report over roster, motions and votes.
WITH states AS (
  SELECT state, count(*) AS rows, arg_min(district, line_no) AS first_district FROM house_members GROUP BY state
), missing AS (
  SELECT roll_call_id FROM house_motions WHERE vote_description IS NULL OR vote_description = ''
)
SELECT 'member' AS section, row_number() OVER (ORDER BY line_no) - 1 AS position, full_name AS item,
       CAST(NULL AS VARCHAR) AS value FROM house_members
UNION ALL SELECT 'state_count', NULL, NULL, CAST(count(*) AS VARCHAR) FROM states
UNION ALL (SELECT 'top_state', NULL, state, CAST(rows AS VARCHAR) FROM states ORDER BY rows DESC, state NULLS LAST LIMIT 1)
UNION ALL SELECT 'at_large', NULL, state, NULL FROM states WHERE first_district = 'At Large'
UNION ALL SELECT 'at_large_count', NULL, NULL, CAST(count(*) AS VARCHAR) FROM states WHERE first_district = 'At Large'
UNION ALL SELECT 'missing_description', NULL, roll_call_id, NULL FROM missing
UNION ALL SELECT 'missing_description_count', NULL, NULL, CAST(count(*) AS VARCHAR) FROM missing
UNION ALL SELECT 'vote_count', NULL, vote, CAST(count(*) AS VARCHAR) FROM house_votes GROUP BY vote
