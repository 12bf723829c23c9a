-- Dense ids per kind in code-point order.
WITH sn AS (SELECT DISTINCT 'artist' AS kind, regexp_replace(regexp_replace(regexp_replace(lower(artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM songs UNION SELECT DISTINCT 'title', regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM songs)
SELECT kind, name, (row_number() OVER (PARTITION BY kind ORDER BY name COLLATE "C") - 1)::BIGINT AS id
FROM sn WHERE name IS NOT NULL
