-- The rows of a relation named raw, with keys, times and coordinates parsed.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(unique_key, ' *[+-]?\d+(\.0*)? *')
         THEN TRY_CAST(split_part(trim(unique_key), '.', 1) AS BIGINT) END AS unique_key,
    CASE WHEN regexp_full_match(created_date, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
          AND trim(created_date) >= '0001'
         THEN TRY_CAST(trim(created_date) AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(closed_date, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
          AND trim(closed_date) >= '0001'
         THEN TRY_CAST(trim(closed_date) AS TIMESTAMP) END AS closed_date,
    CASE WHEN regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(TRY_CAST(latitude AS DOUBLE))
         THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(TRY_CAST(longitude AS DOUBLE))
         THEN TRY_CAST(longitude AS DOUBLE) END AS longitude)
FROM raw
