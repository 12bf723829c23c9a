-- Play totals per song without songs named in the mismatch log.
WITH bad AS (SELECT DISTINCT w[1] AS song_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m WHERE w[1] IS NOT NULL)
SELECT song_id, sum(plays)::BIGINT AS plays FROM plays
WHERE song_id NOT IN (SELECT song_id FROM bad) GROUP BY song_id
