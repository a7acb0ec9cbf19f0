-- Motion rows whose description is null or empty.
SELECT roll_call_id FROM house_motions WHERE vote_description IS NULL OR vote_description = ''
