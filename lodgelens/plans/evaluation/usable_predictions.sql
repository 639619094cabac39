-- Each prediction that has both labels, once, with the tiers by which it exceeds the truth.
SELECT DISTINCT *,
       coalesce(list_position(['High Rating', 'Very High Rating'], predicted), 0)
       - coalesce(list_position(['High Rating', 'Very High Rating'], actual), 0) AS gap
FROM predictions
WHERE actual IS NOT NULL AND predicted IS NOT NULL
