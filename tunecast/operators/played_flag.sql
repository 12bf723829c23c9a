-- Played and carrying a raw hotness.
WITH bad AS (SELECT DISTINCT w[1] AS song_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m WHERE w[1] IS NOT NULL),
totals AS (SELECT song_id, sum(plays)::BIGINT AS plays FROM plays WHERE song_id NOT IN (SELECT song_id FROM bad) GROUP BY song_id)
SELECT s.track_id, s.song_id, t.plays AS plays_total,
  CASE WHEN coalesce(t.plays > 0, false) AND s.song_hotttnesss IS NOT NULL AND NOT isnan(s.song_hotttnesss) THEN 1 ELSE 0 END AS bin_plays
FROM songs AS s LEFT JOIN totals AS t ON s.song_id = t.song_id
