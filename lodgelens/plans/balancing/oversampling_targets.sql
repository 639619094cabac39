-- The rows that each class needs to reach three shares of the largest.
SELECT rating_category, ratio_pct, class_rows, greatest(class_rows, largest * ratio_pct // 100) AS target_rows,
       target_rows - class_rows AS rows_to_add
FROM (
    SELECT rating_category, count(*) AS class_rows, max(count(*)) OVER () AS largest,
           unnest([50, 60, 100]) AS ratio_pct
    FROM train_examples
    WHERE rating_category IS NOT NULL
    GROUP BY rating_category
)
