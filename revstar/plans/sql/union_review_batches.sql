-- Every review line of batch 2 followed by every line of batch 3, repeats kept.
SELECT * FROM review_export WHERE batch_id = 2
UNION ALL
SELECT * FROM review_export WHERE batch_id = 3
