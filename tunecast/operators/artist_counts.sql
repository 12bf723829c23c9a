-- Tag count and similar-artist count per track.
SELECT DISTINCT track_id, coalesce(list_sum(artist_mbtags_count), 0)::BIGINT AS tag_count, len(similar_artists)::INTEGER AS similar_count FROM tracks
