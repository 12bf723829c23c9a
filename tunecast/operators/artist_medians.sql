-- Lower medians of the zero-filled catalog per artist.
WITH bad AS (SELECT DISTINCT w[1] AS song_id FROM (SELECT list_filter(regexp_split_to_array(replace(replace(regexp_extract(value, '(?s)<(.*)>', 1), '<', ''), '>', ''), '\s+'), lambda t: t <> '') AS w FROM mismatch_log WHERE regexp_matches(value, '(?s)<.*>')) AS m WHERE w[1] IS NOT NULL),
totals AS (SELECT song_id, sum(plays)::BIGINT AS plays FROM plays WHERE song_id NOT IN (SELECT song_id FROM bad) GROUP BY song_id),
s AS (SELECT DISTINCT track_id, song_id, artist_name, title, CASE WHEN song_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE song_hotttnesss END AS song_hotttnesss,
        CASE WHEN artist_hotttnesss::VARCHAR = 'nan' THEN NULL ELSE artist_hotttnesss END AS artist_hotttnesss, CASE WHEN artist_familiarity::VARCHAR = 'nan' THEN NULL ELSE artist_familiarity END AS artist_familiarity,
        CASE WHEN loudness::VARCHAR = 'nan' THEN NULL ELSE loudness END AS loudness, CASE WHEN end_of_fade_in::VARCHAR = 'nan' THEN NULL ELSE end_of_fade_in END AS end_of_fade_in, CASE WHEN start_of_fade_out::VARCHAR = 'nan' THEN NULL ELSE start_of_fade_out END AS start_of_fade_out, year FROM songs),
d AS (SELECT DISTINCT artist, title, CASE WHEN mean_price::VARCHAR = 'nan' THEN NULL ELSE mean_price END AS mean_price, downloads, confidence FROM downloads),
joined AS (
  SELECT s.track_id, regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_title, regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS norm_artistname,
    d.mean_price,
    CASE WHEN s.song_hotttnesss IS NULL THEN NULL WHEN s.song_hotttnesss > 0.1 AND s.song_hotttnesss < 1 THEN s.song_hotttnesss ELSE 0.0 END AS norm_song_hotness,
    s.artist_hotttnesss, s.artist_familiarity, s.loudness * s.loudness AS loudness,
    d.downloads * (CASE WHEN d.confidence IS NULL THEN NULL WHEN d.confidence = 'poor' THEN 0.1 WHEN d.confidence = 'average' THEN 0.5
      WHEN d.confidence = 'good' THEN 0.75 WHEN d.confidence = 'very good' THEN 0.9 WHEN d.confidence = 'excellent' THEN 1.0 ELSE 0.0 END)::DOUBLE AS dow_conf,
    CASE WHEN coalesce(t.plays > 0, false) AND s.song_hotttnesss IS NOT NULL THEN 1 ELSE 0 END AS bin_plays,
    coalesce(s.year, 0) AS norm_year,
    CASE WHEN s.start_of_fade_out - s.end_of_fade_in IS NULL THEN NULL
         WHEN s.start_of_fade_out - s.end_of_fade_in >= 60 AND s.start_of_fade_out - s.end_of_fade_in < 180 THEN 1
         WHEN s.start_of_fade_out - s.end_of_fade_in >= 180 AND s.start_of_fade_out - s.end_of_fade_in < 480 THEN 2 ELSE 0 END AS norm_duration,
    (row_number() OVER (ORDER BY s.track_id COLLATE "C" NULLS FIRST, d.artist COLLATE "C" NULLS FIRST, d.title COLLATE "C" NULLS FIRST,
       d.mean_price NULLS FIRST, d.downloads NULLS FIRST, d.confidence COLLATE "C" NULLS FIRST) - 1)::BIGINT AS catalog_id
  FROM s LEFT JOIN totals AS t ON s.song_id = t.song_id
  LEFT JOIN d ON regexp_replace(regexp_replace(regexp_replace(lower(s.artist_name), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.artist), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AND regexp_replace(regexp_replace(regexp_replace(lower(s.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = regexp_replace(regexp_replace(regexp_replace(lower(d.title), '[!-/:-@\[-`{-~]', '', 'g'), '[ \t\n\v\f\r]{2,}', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
med AS (SELECT median(mean_price) AS mp, median(norm_song_hotness) AS nh, median(artist_hotttnesss) AS ah,
               median(artist_familiarity) AS af, median(loudness) AS ld FROM joined),
catalog AS (
  SELECT catalog_id, norm_title, norm_artistname, coalesce(mean_price, mp) AS mean_price,
    coalesce(norm_song_hotness, nh) AS norm_song_hotness, coalesce(artist_hotttnesss, ah) AS artist_hotttnesss,
    coalesce(artist_familiarity, af) AS artist_familiarity, coalesce(loudness, ld) AS loudness, dow_conf, bin_plays::INTEGER AS bin_plays
  FROM joined, med)
, z AS (SELECT norm_artistname, coalesce(mean_price, 0) AS mean_price, coalesce(norm_song_hotness, 0) AS norm_song_hotness,
  coalesce(artist_hotttnesss, 0) AS artist_hotttnesss, coalesce(artist_familiarity, 0) AS artist_familiarity,
  coalesce(loudness, 0) AS loudness, coalesce(dow_conf, 0) AS dow_conf, coalesce(bin_plays, 0) AS bin_plays FROM catalog)
SELECT norm_artistname, quantile_disc(mean_price, 0.5) AS mean_price, quantile_disc(norm_song_hotness, 0.5) AS norm_song_hotness,
  quantile_disc(artist_hotttnesss, 0.5) AS artist_hotttnesss, quantile_disc(artist_familiarity, 0.5) AS artist_familiarity,
  quantile_disc(loudness, 0.5) AS loudness, quantile_disc(dow_conf, 0.5) AS dow_conf, quantile_disc(bin_plays, 0.5)::INTEGER AS bin_plays
FROM z GROUP BY norm_artistname
