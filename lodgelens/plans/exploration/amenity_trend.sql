-- Mean rating and price within ten equal bins of the amenity count.
WITH counted AS (
    SELECT amenity_count, review_scores_rating, price
    FROM {{listings_without_nan}} JOIN {{amenity_counts}} USING (row_id)
    WHERE review_scores_rating IS NOT NULL AND price IS NOT NULL
), edges AS (
    SELECT bin_no, low + (high - low) * (bin_no - 1) / 10 AS lower_edge, low + (high - low) * bin_no / 10 AS upper_edge
    FROM (
        SELECT min(amenity_count) AS low, max(amenity_count) AS high, unnest(range(1, 11))::INTEGER AS bin_no
        FROM counted HAVING count(*) > 0
    )
)
SELECT bin_no, lower_edge, upper_edge, count(price) AS listing_count,
       avg(review_scores_rating) AS mean_rating, avg(price) AS mean_price
FROM edges LEFT JOIN counted ON amenity_count <= upper_edge AND (amenity_count > lower_edge OR bin_no = 1)
GROUP BY 1, 2, 3
