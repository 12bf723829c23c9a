-- Hotness kept strictly inside (0.1, 1), else 0; missing stays missing.
SELECT track_id, song_hotttnesss,
  CASE WHEN song_hotttnesss IS NULL OR isnan(song_hotttnesss) THEN NULL
       WHEN song_hotttnesss > 0.1 AND song_hotttnesss < 1 THEN song_hotttnesss ELSE 0.0 END AS norm_song_hotness
FROM songs
