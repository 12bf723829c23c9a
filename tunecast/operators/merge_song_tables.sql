-- The sales view joined to the popularity view on the three ids.
WITH s AS (SELECT DISTINCT track_id, song_id, artist_id, artist_name, title FROM songs),
d AS (SELECT DISTINCT artist, title, mean_price, downloads, confidence FROM downloads),
sales AS (
SELECT s.track_id, s.song_id, s.artist_id, regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_artistname, regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_title,
  d.mean_price, d.downloads, d.confidence
FROM s LEFT JOIN d ON regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AND regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
bad AS (SELECT DISTINCT w[1] AS song_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m WHERE w[1] IS NOT NULL),
totals AS (SELECT song_id, sum(plays)::BIGINT AS plays FROM plays WHERE song_id NOT IN (SELECT song_id FROM bad) GROUP BY song_id),
jams AS (SELECT track_id, count(*) AS jams FROM likes GROUP BY track_id)
SELECT a.*, t.plays, j.jams FROM sales AS a
LEFT JOIN totals AS t ON a.song_id = t.song_id LEFT JOIN jams AS j ON a.track_id = j.track_id
