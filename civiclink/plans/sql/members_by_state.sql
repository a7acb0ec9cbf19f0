-- Members of each lower-cased state in line order.
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS member_id FROM house_members
), store AS (
  SELECT lower(state) AS state,
         list({'member_id': member_id, 'name': full_name, 'district': district} ORDER BY line_no) AS members
  FROM ranked WHERE state IS NOT NULL GROUP BY lower(state)
)
SELECT state, members FROM store
