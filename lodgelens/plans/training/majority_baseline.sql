-- The commonest training class as the prediction for every test example.
WITH usable AS {{usable_examples}}, majority AS (
    SELECT rating_category FROM usable WHERE split_name = 'train' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT *, actual = predicted AS is_correct
FROM (
    SELECT example_id, rating_category AS actual, (SELECT * FROM majority) AS predicted
    FROM usable WHERE split_name = 'test'
)
WHERE predicted IS NOT NULL
