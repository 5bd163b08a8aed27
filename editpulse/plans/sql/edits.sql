-- The rows of the default snapshot that have a centroid.
SELECT * FROM {{positioned_stats}} WHERE ds = '2024-10-20' AND centroid IS NOT NULL
