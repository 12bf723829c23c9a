-- The song name subset.
SELECT track_id, artist_id, artist_name, song_id, title FROM songs
