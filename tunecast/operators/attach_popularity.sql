-- Each distinct song with play total and like count.
WITH bad AS (SELECT DISTINCT w[1] AS song_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m WHERE w[1] IS NOT NULL),
totals AS (SELECT song_id, sum(plays)::BIGINT AS plays FROM plays WHERE song_id NOT IN (SELECT song_id FROM bad) GROUP BY song_id),
jams AS (SELECT track_id, count(*) AS jams FROM likes GROUP BY track_id),
base AS (SELECT DISTINCT track_id, song_id, artist_id FROM songs)
SELECT b.track_id, b.song_id, b.artist_id, t.plays, j.jams
FROM base AS b LEFT JOIN totals AS t ON b.song_id = t.song_id LEFT JOIN jams AS j ON b.track_id = j.track_id
