-- Plausible duration, liked flag, tempo copy.
WITH jams AS (SELECT track_id, count(*) AS jams FROM likes GROUP BY track_id)
SELECT s.track_id,
  CASE WHEN s.duration IS NULL OR isnan(s.duration) THEN NULL WHEN s.duration BETWEEN 60 AND 450 THEN 1 ELSE 0 END AS bin_duration,
  CASE WHEN coalesce(j.jams > 0, false) THEN 1 ELSE 0 END AS bin_jams,
  CASE WHEN isnan(s.tempo) THEN NULL ELSE s.tempo END AS bin_tempo
FROM songs AS s LEFT JOIN jams AS j ON s.track_id = j.track_id
