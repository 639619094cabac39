-- Each labelled example's weight against class imbalance, in the full and the mild form.
SELECT example_id, rating_category,
       count(*) OVER () / count(*) OVER own / count(DISTINCT rating_category) OVER () AS balanced_weight,
       sqrt(count(*) OVER () / count(*) OVER own) AS sqrt_weight
FROM train_examples
WHERE rating_category IS NOT NULL
WINDOW own AS (PARTITION BY rating_category)
