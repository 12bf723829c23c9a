-- Count, missing, mean, sample deviation, extremes and quartiles per numeric song column.
WITH long AS (SELECT 'end_of_fade_in' AS column_name, (CASE WHEN end_of_fade_in::VARCHAR = 'nan' THEN NULL ELSE end_of_fade_in END)::DOUBLE AS value FROM songs UNION ALL SELECT 'start_of_fade_out' AS column_name, (CASE WHEN start_of_fade_out::VARCHAR = 'nan' THEN NULL ELSE start_of_fade_out END)::DOUBLE AS value FROM songs UNION ALL SELECT 'analysis_sample_rate' AS column_name, (CASE WHEN analysis_sample_rate::VARCHAR = 'nan' THEN NULL ELSE analysis_sample_rate END)::DOUBLE AS value FROM songs UNION ALL SELECT 'duration' AS column_name, (CASE WHEN duration::VARCHAR = 'nan' THEN NULL ELSE duration END)::DOUBLE AS value FROM songs UNION ALL SELECT 'loudness' AS column_name, (CASE WHEN loudness::VARCHAR = 'nan' THEN NULL ELSE loudness END)::DOUBLE AS value FROM songs UNION ALL SELECT 'tempo' AS column_name, (CASE WHEN tempo::VARCHAR = 'nan' THEN NULL ELSE tempo END)::DOUBLE AS value FROM songs UNION ALL SELECT 'key' AS column_name, (CASE WHEN key::VARCHAR = 'nan' THEN NULL ELSE key END)::DOUBLE AS value FROM songs UNION ALL SELECT 'key_confidence' AS column_name, (CASE WHEN key_confidence::VARCHAR = 'nan' THEN NULL ELSE key_confidence END)::DOUBLE AS value FROM songs UNION ALL SELECT 'mode' AS column_name, (CASE WHEN mode::VARCHAR = 'nan' THEN NULL ELSE mode END)::DOUBLE AS value FROM songs UNION ALL SELECT 'mode_confidence' AS column_name, (CASE WHEN mode_confidence::VARCHAR = 'nan' THEN NULL ELSE mode_confidence END)::DOUBLE AS value FROM songs UNION ALL SELECT 'time_signature' AS column_name, (CASE WHEN time_signature::VARCHAR = 'nan' THEN NULL ELSE time_signature END)::DOUBLE AS value FROM songs UNION ALL SELECT 'time_signature_confidence' AS column_name, (CASE WHEN time_signature_confidence::VARCHAR = 'nan' THEN NULL ELSE time_signature_confidence END)::DOUBLE AS value FROM songs UNION ALL SELECT 'danceability' AS column_name, (CASE WHEN danceability::VARCHAR = 'nan' THEN NULL ELSE danceability END)::DOUBLE AS value FROM songs UNION ALL SELECT 'energy' AS column_name, (CASE WHEN energy::VARCHAR = 'nan' THEN NULL ELSE energy END)::DOUBLE AS value FROM songs UNION ALL SELECT 'artist_familiarity' AS column_name, (CASE WHEN artist_familiarity::VARCHAR = 'nan' THEN NULL ELSE artist_familiarity END)::DOUBLE AS value FROM songs UNION ALL SELECT 'artist_hotttnesss' AS column_name, (CASE WHEN artist_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE artist_hotttnesss END)::DOUBLE AS value FROM songs UNION ALL SELECT 'song_hotttnesss' AS column_name, (CASE WHEN song_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE song_hotttnesss END)::DOUBLE AS value FROM songs UNION ALL SELECT 'year' AS column_name, (CASE WHEN year::VARCHAR = 'nan' THEN NULL ELSE year END)::DOUBLE AS value FROM songs)
SELECT column_name, count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
  stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM long GROUP BY column_name
