-- Each feature's outcome: dropped as a near-repeat, or ranked by mutual information with the class.
WITH filtered AS {{correlation_filter}}, binned AS (
    SELECT feature, rating_category, count(*) OVER own AS n, 10 * (rank() OVER (own ORDER BY value) - 1) // n AS bin
    FROM {{feature_values}} JOIN filtered USING (feature)
    WHERE kept AND rating_category IS NOT NULL
    WINDOW own AS (PARTITION BY feature)
), surprises AS (
    SELECT feature, ln(
               n * count(*) OVER (PARTITION BY feature, bin, rating_category)
               / count(*) OVER (PARTITION BY feature, bin) / count(*) OVER (PARTITION BY feature, rating_category)
           ) AS nats
    FROM binned
), ranking AS (
    SELECT feature, avg(nats) AS mutual_information,
           (row_number() OVER (ORDER BY round(mutual_information, 9) DESC, feature))::INTEGER AS feature_rank
    FROM surprises GROUP BY feature
)
SELECT feature,
       CASE WHEN NOT kept THEN 'correlated' WHEN feature_rank <= 15 THEN 'selected' ELSE 'uninformative' END AS outcome,
       mutual_information, feature_rank
FROM filtered LEFT JOIN ranking USING (feature)
