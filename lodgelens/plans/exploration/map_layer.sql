-- Map points with their city's size and a colour for price and for class.
SELECT row_id, proper_city AS city, latitude, longitude, count(*) OVER (PARTITION BY proper_city) AS city_listings,
       least(greatest(price, quantile_cont(price, 0.01) OVER ()), quantile_cont(price, 0.99) OVER ()) AS price_shade,
       rating_category, (dense_rank() OVER (ORDER BY rating_category) - 1)::INTEGER AS class_code
FROM {{classed_listings}}
WHERE proper_city IS NOT NULL AND latitude + longitude + price IS NOT NULL AND rating_category IS NOT NULL
