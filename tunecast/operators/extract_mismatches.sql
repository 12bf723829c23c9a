-- (song_id, track_id) from log lines holding <...>.
SELECT w[1] AS song_id, w[2] AS track_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m
