-- The names and positions of each listing's indicators that are 1.
WITH cells AS (
    SELECT row_id, feature || '_' || value AS name, (dense_rank() OVER (
               ORDER BY list_position(['property_type', 'room_type', 'city', 'neighbourhood'], feature), value
           ) - 1)::INTEGER AS position
    FROM listings UNPIVOT (value FOR feature IN (property_type, room_type, city, neighbourhood))
)
SELECT row_id, (SELECT count(DISTINCT position)::INTEGER FROM cells) AS width,
       coalesce(list(name ORDER BY position) FILTER (name IS NOT NULL), []) AS hot_names,
       coalesce(list(position ORDER BY position) FILTER (name IS NOT NULL), []) AS hot_positions
FROM listings LEFT JOIN cells USING (row_id)
GROUP BY row_id
