-- Each request: is its lower-cased text a store key, and how many members the key has.
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS member_id FROM house_members
), store AS (
  SELECT lower(state) AS state,
         list({'member_id': member_id, 'name': full_name, 'district': district} ORDER BY line_no) AS members
  FROM ranked WHERE state IS NOT NULL GROUP BY lower(state)
)
SELECT r.request_id, r.state, s.state IS NOT NULL AS known, CAST(coalesce(len(s.members), 0) AS BIGINT) AS members
FROM state_requests r LEFT JOIN store s ON lower(r.state) = s.state
