-- Total plays per song over all rows.
SELECT song_id, sum(plays)::BIGINT AS plays FROM plays GROUP BY song_id
