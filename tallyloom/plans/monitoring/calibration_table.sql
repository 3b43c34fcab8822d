-- uses: prediction_populations
WITH sorted AS (
    SELECT model_name, population, list(score ORDER BY score) AS scores, count(*) AS n, if(population = 'all', 10, 6) AS k
    FROM prediction_populations
    GROUP BY model_name, population
    HAVING population = 'all' OR count(*) >= 10
), cuts AS (
    -- An interpolated cut point lies below a score exactly if the score at its lower rank does.
    SELECT model_name, population, [scores[(n - 1) * step // k + 1] FOR step IN range(1, k)] AS points FROM sorted
)
SELECT model_name, population, (1 + len([point FOR point IN points IF point < score]))::INT AS bin_no,
    count(*) AS n, avg(score) AS mean_score, avg(y_true) AS observed_rate
FROM prediction_populations JOIN cuts USING (model_name, population)
GROUP BY 1, 2, 3
