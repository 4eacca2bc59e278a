-- with: files, file_cells, loaded_rows
SELECT file_id, line_no,
    numbers[1] AS feature_0, numbers[2] AS feature_1, numbers[3] AS feature_2, numbers[4] AS feature_3,
    numbers[5] AS feature_4, numbers[6] AS feature_5, numbers[7] AS feature_6, numbers[8] AS feature_7,
    numbers[9] AS feature_8, numbers[10] AS feature_9, numbers[11] AS feature_10, numbers[12] AS feature_11,
    numbers[13] AS feature_12, numbers[14] AS feature_13, numbers[15] AS feature_14, numbers[16] AS feature_15,
    numbers[17] AS feature_16, numbers[18] AS feature_17, numbers[19] AS feature_18, numbers[20] AS feature_19,
    target
FROM loaded_rows
WHERE fault IS NULL
