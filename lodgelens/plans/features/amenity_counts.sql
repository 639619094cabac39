-- The number of non-blank items in each listing's amenities.
SELECT row_id, coalesce(len(list_filter(
           string_split(trim(amenities, '{}'), ','), lambda item: regexp_matches(item, '[^\s\pZ]')
       )), 0)::INTEGER AS amenity_count
FROM listings
