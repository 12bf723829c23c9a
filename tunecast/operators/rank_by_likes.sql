-- Tracks ranked by likes, then id.
SELECT track_id, jams, (row_number() OVER (ORDER BY jams DESC, track_id COLLATE "C"))::INTEGER AS rank
FROM (SELECT track_id, count(*) AS jams FROM likes GROUP BY track_id) AS j
