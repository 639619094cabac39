-- The listings with their response rate as a number.
SELECT * EXCLUDE (rate) REPLACE (if(isnan(rate), NULL, rate) AS host_response_rate)
FROM (
    SELECT *, try_cast(trim(replace(host_response_rate, '%', '')) AS DOUBLE) AS rate
    FROM {{listings_without_nan}}
)
