-- Least and greatest beat start and pitch value.
SELECT DISTINCT track_id, list_min(beats_start) AS min_beat, list_max(beats_start) AS max_beat,
  list_min(flatten(segments_pitches)) AS min_pitch, list_max(flatten(segments_pitches)) AS max_pitch FROM tracks
