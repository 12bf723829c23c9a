-- Means of pitches, timbre, peak loudness, beat and tatum starts; -1000 when empty.
SELECT DISTINCT track_id,
  coalesce(list_avg(flatten(segments_pitches)), -1000.0) AS mean_pitch,
  coalesce(list_avg(flatten(segments_timbre)), -1000.0) AS mean_timbre,
  coalesce(list_avg(segments_loudness_max), -1000.0) AS mean_loudness_max,
  coalesce(list_avg(beats_start), -1000.0) AS mean_beat_start,
  coalesce(list_avg(tatums_start), -1000.0) AS mean_tatum_start FROM tracks
