-- Each non-null value of six columns, with its shares.
SELECT column_name, value_text, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct_of_filled,
       100 * count(*) / (SELECT count(*) FROM listings) AS pct_of_all
FROM {{classed_listings}}
UNPIVOT (value_text FOR column_name IN (
    room_type, city, neighbourhood, host_identity_verified, host_response_rate, rating_category
))
GROUP BY column_name, value_text
