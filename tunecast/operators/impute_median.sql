-- Distinct songs with missing values filled by exact column medians.
WITH s AS (SELECT DISTINCT track_id, CASE WHEN duration::VARCHAR = 'nan' THEN NULL ELSE duration END AS duration, CASE WHEN loudness::VARCHAR = 'nan' THEN NULL ELSE loudness END AS loudness, CASE WHEN tempo::VARCHAR = 'nan' THEN NULL ELSE tempo END AS tempo,
  CASE WHEN artist_familiarity::VARCHAR = 'nan' THEN NULL ELSE artist_familiarity END AS artist_familiarity, CASE WHEN artist_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE artist_hotttnesss END AS artist_hotttnesss, CASE WHEN song_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE song_hotttnesss END AS song_hotttnesss FROM songs),
m AS (SELECT median(duration) AS a, median(loudness) AS b, median(tempo) AS c, median(artist_familiarity) AS d,
  median(artist_hotttnesss) AS e, median(song_hotttnesss) AS f FROM s)
SELECT track_id, coalesce(duration, a) AS duration, coalesce(loudness, b) AS loudness, coalesce(tempo, c) AS tempo,
  coalesce(artist_familiarity, d) AS artist_familiarity, coalesce(artist_hotttnesss, e) AS artist_hotttnesss,
  coalesce(song_hotttnesss, f) AS song_hotttnesss FROM s, m
