-- The ten commonest values of each categorical column, and how far the first dominates.
WITH counts AS (
    SELECT column_name, value AS value_text, count(*) AS row_count
    FROM {{listing_cells}}
    WHERE column_name IN ('property_type', 'room_type', 'city', 'host_identity_verified', 'neighbourhood')
    GROUP BY 1, 2
)
SELECT column_name, (row_number() OVER (own ORDER BY row_count DESC, value_text NULLS FIRST))::INTEGER AS value_rank,
       value_text, row_count, count(value_text) OVER own AS distinct_values,
       coalesce(max(row_count) FILTER (value_text IS NULL) OVER own, 0) AS null_count,
       100 * max(row_count) OVER own / sum(row_count) OVER own AS dominant_pct,
       CASE WHEN round(dominant_pct, 3) > 70 THEN 'highly_imbalanced'
            WHEN round(dominant_pct, 3) > 50 THEN 'imbalanced' ELSE 'balanced' END AS balance
FROM counts
WINDOW own AS (PARTITION BY column_name)
QUALIFY value_rank <= 10
