-- The snapshot of every input row, label columns as they were.
SELECT row_id, coarse, fine, reason, multi FROM articles
