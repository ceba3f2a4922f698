WITH
-- include: duration_buckets,
-- include: bucket_quantiles
SELECT * RENAME (series AS stage) FROM bucket_quantiles
