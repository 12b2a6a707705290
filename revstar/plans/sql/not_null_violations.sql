-- One row per distinct review line and required column that is NULL.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_index ORDER BY batch_id) AS rn
    FROM review_export) WHERE rn = 1
),
classified AS (
  SELECT *, CASE
    WHEN reviewerID IS NULL THEN 'null_reviewer'
    WHEN asin IS NULL THEN 'null_asin'
    WHEN helpful IS NOT NULL
         AND NOT regexp_full_match(helpful, '\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]')
      THEN 'bad_helpful'
    WHEN unixReviewTime IS NOT NULL AND NOT regexp_full_match(unixReviewTime, '[+-]?[0-9]+')
      THEN 'bad_unix_time'
    WHEN reviewTime IS NOT NULL
         AND NOT (regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                  AND try_strptime(reviewTime, '%m %d, %Y') IS NOT NULL)
      THEN 'bad_review_date'
  END AS reason
  FROM lines
)
SELECT row_index, column_name, batch_id FROM (
  SELECT row_index, batch_id, 'reviewerID' AS column_name FROM lines WHERE reviewerID IS NULL
  UNION ALL SELECT row_index, batch_id, 'asin' FROM lines WHERE asin IS NULL
  UNION ALL SELECT row_index, batch_id, 'unixReviewTime' FROM lines WHERE unixReviewTime IS NULL
  UNION ALL SELECT row_index, batch_id, 'reviewTime' FROM lines WHERE reviewTime IS NULL
  UNION ALL SELECT row_index, batch_id, 'overall' FROM lines WHERE overall IS NULL)
