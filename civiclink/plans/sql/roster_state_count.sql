-- Distinct states, a null state counting as one value.
SELECT count(DISTINCT coalesce(state, chr(0) || 'null')) AS states FROM house_members
