-- One row per distinct staged review day with its calendar parts.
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
),
staged AS (
  SELECT row_index, reviewerID, asin, reviewerName,
         CASE WHEN helpful IS NULL THEN []::BIGINT[] ELSE CAST(helpful AS BIGINT[]) END AS helpful,
         reviewText, CAST(round(overall) AS BIGINT) AS overall, summary,
         CAST(unixReviewTime AS BIGINT) AS unixReviewTime,
         CAST(strptime(reviewTime, '%m %d, %Y') AS DATE) AS reviewDate, batch_id
  FROM classified WHERE reason IS NULL
)
SELECT DISTINCT strftime(reviewDate, '%Y%m%d') AS date_id, reviewDate AS date_value,
       CAST(year(reviewDate) AS BIGINT) AS year, CAST(month(reviewDate) AS BIGINT) AS month,
       strftime(reviewDate, '%Y-%m') AS year_month
FROM staged WHERE reviewDate IS NOT NULL
