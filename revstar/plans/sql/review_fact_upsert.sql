-- Final fact table: measures of the latest batch holding each key, load time of the earliest.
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
),
per_batch AS (
  SELECT batch_id, reviewerID, asin, reviewDate, unixReviewTime,
         sum(overall) AS s, count(overall) AS n
  FROM staged WHERE reviewDate IS NOT NULL AND unixReviewTime IS NOT NULL
  GROUP BY ALL HAVING count(overall) > 0
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY reviewerID, asin, reviewDate, unixReviewTime
                       ORDER BY batch_id DESC) AS recency,
    min(batch_id) OVER (PARTITION BY reviewerID, asin, reviewDate, unixReviewTime) AS first_batch
  FROM per_batch
)
SELECT md5(asin || '~' || reviewerID || '~' || strftime(reviewDate, '%Y-%m-%d') || '~'
           || CAST(unixReviewTime AS VARCHAR)) AS reviewer_rating_pk,
       reviewerID, asin, strftime(reviewDate, '%Y%m%d') AS date_id, reviewDate AS date_value,
       unixReviewTime,
       (CASE WHEN s < 0 THEN -1 ELSE 1 END) * CAST((200 * abs(s) + n) // (2 * n) AS DOUBLE) / 100
         AS average_rating,
       n AS review_count,
       CAST(timezone('UTC', last_load.loaded_at) AS DATE) AS start_date,
       timezone('UTC', first_load.loaded_at) AS load_timestamp
FROM ranked
JOIN load_batches AS last_load ON last_load.batch_id = ranked.batch_id
JOIN load_batches AS first_load ON first_load.batch_id = ranked.first_batch
WHERE recency = 1
