SELECT vector_id,
    numbers[1] AS feature_0, numbers[2] AS feature_1, numbers[3] AS feature_2, numbers[4] AS feature_3,
    numbers[5] AS feature_4, numbers[6] AS feature_5, numbers[7] AS feature_6, numbers[8] AS feature_7,
    nullif(label, '') AS target
FROM (SELECT *, list_transform(features, lambda x: CASE WHEN NOT isnan(x) THEN x END) AS numbers FROM labelled_vectors)
WHERE len(features) = 8
