-- Distinct normalised names in songs, in downloads and in both.
WITH sn AS (SELECT DISTINCT 'artist' AS kind, regexp_replace(regexp_replace(regexp_replace(lower(artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM songs UNION SELECT DISTINCT 'title', regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM songs),
dn AS (SELECT DISTINCT 'artist' AS kind, regexp_replace(regexp_replace(regexp_replace(lower(artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM downloads UNION SELECT DISTINCT 'title', regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM downloads),
s AS (SELECT * FROM sn WHERE name IS NOT NULL), dl AS (SELECT * FROM dn WHERE name IS NOT NULL)
SELECT k.kind AS field,
  (SELECT count(*) FROM s WHERE s.kind = k.kind) AS in_songs,
  (SELECT count(*) FROM dl WHERE dl.kind = k.kind) AS in_downloads,
  (SELECT count(*) FROM s JOIN dl ON s.kind = dl.kind AND s.name = dl.name WHERE s.kind = k.kind) AS in_both
FROM (SELECT 'artist' AS kind UNION ALL SELECT 'title') AS k
