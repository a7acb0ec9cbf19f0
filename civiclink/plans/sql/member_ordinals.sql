-- Roster rows numbered from 0 in line order.
SELECT row_number() OVER (ORDER BY line_no) - 1 AS member_id, line_no, full_name, state, district
FROM house_members
