-- Loudness squared.
SELECT track_id, CASE WHEN isnan(loudness) THEN NULL ELSE loudness * loudness END AS loudness_sq FROM songs
