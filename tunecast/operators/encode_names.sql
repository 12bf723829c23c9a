-- Artist and title ids for every song with both names.
WITH names AS (SELECT DISTINCT track_id, regexp_replace(regexp_replace(regexp_replace(lower(artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist, regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title FROM songs),
a AS (SELECT name, (row_number() OVER (ORDER BY name COLLATE "C") - 1)::BIGINT AS id FROM (SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM songs) AS x WHERE name IS NOT NULL),
t AS (SELECT name, (row_number() OVER (ORDER BY name COLLATE "C") - 1)::BIGINT AS id FROM (SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM songs) AS x WHERE name IS NOT NULL)
SELECT n.track_id, n.artist, a.id AS artist_id, n.title, t.id AS title_id
FROM names AS n JOIN a ON n.artist = a.name JOIN t ON n.title = t.name
