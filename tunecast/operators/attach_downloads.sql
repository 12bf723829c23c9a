-- Sales left-joined to distinct songs on normalised names.
WITH s AS (SELECT DISTINCT track_id, song_id, artist_id, artist_name, title FROM songs),
d AS (SELECT DISTINCT artist, title, mean_price, downloads, confidence FROM downloads),
sales AS (
SELECT s.track_id, s.song_id, s.artist_id, regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_artistname, regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_title,
  d.mean_price, d.downloads, d.confidence
FROM s LEFT JOIN d ON regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AND regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
SELECT * FROM sales
