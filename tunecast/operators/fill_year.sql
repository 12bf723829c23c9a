-- Missing year as 0.
SELECT track_id, coalesce(year, 0) AS norm_year FROM songs
