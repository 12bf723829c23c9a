-- Song names absent from the sales table.
WITH sn AS (SELECT DISTINCT 'artist' AS kind, regexp_replace(regexp_replace(regexp_replace(lower(artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM songs UNION SELECT DISTINCT 'title', regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM songs),
dn AS (SELECT DISTINCT 'artist' AS kind, regexp_replace(regexp_replace(regexp_replace(lower(artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM downloads UNION SELECT DISTINCT 'title', regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM downloads),
s AS (SELECT * FROM sn WHERE name IS NOT NULL), dl AS (SELECT * FROM dn WHERE name IS NOT NULL)
SELECT kind AS field, name FROM (SELECT * FROM s EXCEPT SELECT * FROM dl) AS x ORDER BY field, name
