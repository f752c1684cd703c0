WITH others AS (
    SELECT f.fold, a.strength, count(*) AS times
    FROM (SELECT DISTINCT fold FROM assign_folds) f
    JOIN assign_folds a ON a.fold <> f.fold
    GROUP BY f.fold, a.strength
)
SELECT
    fold,
    count(*) AS examples,
    predicted,
    avg((predicted = strength)::INT) AS accuracy,
    avg((predicted - strength) ^ 2) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(predicted - strength)) / 2 AS nmae
FROM assign_folds
JOIN (SELECT fold, first(strength ORDER BY times DESC, strength) AS predicted FROM others GROUP BY fold) USING (fold)
GROUP BY fold, predicted
