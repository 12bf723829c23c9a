-- Seven validity checks; missing input gives false.
SELECT track_id,
  coalesce(loudness::VARCHAR <> 'nan' AND loudness <> 0 AND loudness > -1000000, false) AS valid_loudness,
  coalesce(duration::VARCHAR <> 'nan' AND duration > 0, false) AS valid_duration,
  coalesce(tempo::VARCHAR <> 'nan' AND tempo > 0, false) AS valid_tempo,
  coalesce(artist_familiarity::VARCHAR <> 'nan' AND artist_familiarity > 0, false) AS valid_familiarity,
  coalesce(artist_hotttnesss::VARCHAR <> 'nan' AND artist_hotttnesss > 0, false) AS valid_artist_hotness,
  coalesce(key >= 0, false) AS valid_key,
  coalesce(length(title) > 0, false) AS valid_title
FROM songs
