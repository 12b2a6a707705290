-- Export lines delivered two or more times, in both exports.
SELECT 'review_export' AS table_name, CAST(row_index AS VARCHAR) AS line_id,
       min(batch_id) AS batch_id, count(*) AS copies
FROM review_export GROUP BY row_index HAVING count(*) >= 2
UNION ALL
SELECT 'product_export', metadataid, min(batch_id), count(*)
FROM product_export GROUP BY metadataid HAVING count(*) >= 2
