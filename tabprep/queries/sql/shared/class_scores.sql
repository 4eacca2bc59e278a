-- The answers for labelled samples, and the scores of each class that occurs in them.
judged AS (
    SELECT answers.*, run_id, target FROM answers JOIN samples ON id = sample_id WHERE target IS NOT NULL
),
classes AS (SELECT model_id, target AS class FROM judged UNION SELECT model_id, prediction FROM judged),
class_scores AS (
    SELECT model_id, class,
        count(*) FILTER (target = class) AS support,
        count(*) FILTER (target = class AND prediction = class) AS hits,
        if(hits = 0, 0, hits / count(*) FILTER (prediction = class)) AS precision_score,
        if(hits = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
    FROM classes JOIN judged USING (model_id)
    GROUP BY model_id, class
)
