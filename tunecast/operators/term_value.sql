-- Sum of the first three products of term frequency and weight.
SELECT DISTINCT track_id, coalesce(list_sum([artist_terms_freq[i] * artist_terms_weight[i]
  FOR i IN range(1, least(3, len(artist_terms_freq), len(artist_terms_weight)) + 1)]), 0.0) AS term_value FROM tracks
