-- Each failed format check of each roster row.
SELECT line_no, 'state' AS "check" FROM house_members
WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}')
UNION ALL
SELECT line_no, 'district' FROM house_members
WHERE district IS NULL OR NOT (district IN ('At Large', 'Delegate', 'Resident Commissioner')
                               OR regexp_full_match(district, '[1-9][0-9]*(st|d|th)'))
UNION ALL
SELECT line_no, 'name_spaces' FROM house_members WHERE regexp_matches(full_name, '^\s|\s$')
UNION ALL
SELECT line_no, 'name_form' FROM house_members WHERE NOT strpos(full_name, ', ') > 1
