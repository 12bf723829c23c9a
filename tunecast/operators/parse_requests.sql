-- Requests split into normalised artist and title.
SELECT DISTINCT request_id,
  regexp_replace(regexp_replace(regexp_replace(lower(coalesce(string_split(coalesce(line, ''), ';')[1], '')), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist,
  CASE WHEN len(string_split(coalesce(line, ''), ';')) >= 2 AND string_split(coalesce(line, ''), ';')[2] <> ''
       THEN regexp_replace(regexp_replace(regexp_replace(lower(string_split(coalesce(line, ''), ';')[2]), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS title,
  received_at
FROM requests
