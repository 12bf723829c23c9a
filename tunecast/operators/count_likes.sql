-- Likes per track; repeated likes count again.
SELECT track_id, count(*) AS jams FROM likes GROUP BY track_id
