-- Band of the audible length.
SELECT track_id, CASE WHEN d IS NULL OR isnan(d) THEN NULL WHEN d >= 60 AND d < 180 THEN 1
  WHEN d >= 180 AND d < 480 THEN 2 ELSE 0 END AS norm_duration
FROM (SELECT track_id, start_of_fade_out - end_of_fade_in AS d FROM songs) AS s
