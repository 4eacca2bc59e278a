-- with: files
SELECT file_id, feed_id,
    CASE WHEN status != 'readable' THEN status WHEN missing_columns != [] THEN 'missing_columns' ELSE 'passed' END
        AS outcome,
    n_rows, if(outcome = 'passed', n_rows, 0) AS n_accepted
FROM files
