-- First three products of term frequency and weight, padded with -1000.
SELECT DISTINCT track_id, [CASE WHEN i <= least(len(artist_terms_freq), len(artist_terms_weight))
    THEN artist_terms_freq[i] * artist_terms_weight[i] ELSE -1000.0 END FOR i IN range(1, 4)] AS scores FROM tracks
