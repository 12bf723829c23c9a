-- Downloads weighted by confidence.
SELECT artist, title, downloads, confidence,
  downloads * CASE WHEN confidence IS NULL THEN NULL WHEN confidence = 'poor' THEN 0.1
    WHEN confidence = 'average' THEN 0.5 WHEN confidence = 'good' THEN 0.75
    WHEN confidence = 'very good' THEN 0.9 WHEN confidence = 'excellent' THEN 1.0 ELSE 0.0 END::DOUBLE AS dow_conf
FROM downloads
