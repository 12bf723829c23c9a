-- First three artist terms padded with ''.
SELECT DISTINCT track_id, list_concat(artist_terms, ['', '', ''])[1:3] AS top_terms FROM tracks
