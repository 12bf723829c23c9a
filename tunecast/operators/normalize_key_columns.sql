-- Sales rows with normalised names.
SELECT regexp_replace(regexp_replace(regexp_replace(lower(artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist, regexp_replace(regexp_replace(regexp_replace(lower(title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title, mean_price, downloads, confidence FROM downloads
