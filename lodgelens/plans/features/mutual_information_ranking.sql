-- The model's numeric features by mutual information with the class, over ten bins by rank.
WITH binned AS (
    SELECT feature, rating_category, count(*) OVER own AS n, 10 * (rank() OVER (own ORDER BY value) - 1) // n AS bin
    FROM train_examples
    UNPIVOT (value FOR feature IN (
        COLUMNS(* EXCLUDE (example_id, property_type, room_type, city, neighbourhood, rating_category))
    ))
    WHERE rating_category IS NOT NULL AND NOT isnan(value)
    WINDOW own AS (PARTITION BY feature)
), surprises AS (
    SELECT feature, n, ln(
               n * count(*) OVER (PARTITION BY feature, bin, rating_category)
               / count(*) OVER (PARTITION BY feature, bin) / count(*) OVER (PARTITION BY feature, rating_category)
           ) AS nats
    FROM binned
)
SELECT feature, n, avg(nats) AS mutual_information,
       (row_number() OVER (ORDER BY round(mutual_information, 9) DESC, feature))::INTEGER AS feature_rank
FROM surprises
GROUP BY feature, n
