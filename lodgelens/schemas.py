"""Table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ROW_KEY = "row_id"

SEARCH_PAGES = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "city": "string",
    "page_num": "int",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}

LISTING_PAGES = {
    "fetch_id": "bigint",
    "crawl_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}

SCRAPED = {
    "city": "string",
    "property_type": "string",
    "neighbourhood": "string",
    "listing_url": "string",
    "room_type": "string",
    "guests": "double",
    "bedrooms": "double",
    "beds": "double",
    "bathrooms": "double",
    "bathroom_type": "string",
    "price_per_night": "double",
    "rating": "double",
    "review_count": "double",
    "latitude": "double",
    "longitude": "double",
    "is_superhost": "boolean",
    "host_response_rate": "double",
    "host_identity_verified": "boolean",
    "free_cancellation": "boolean",
    "amenities": "string",
}

BULK = {
    "id": "bigint",
    "log_price": "double",
    "property_type": "string",
    "room_type": "string",
    "amenities": "string",
    "accommodates": "double",
    "bathrooms": "double",
    "city": "string",
    "host_identity_verified": "string",
    "host_response_rate": "string",
    "latitude": "double",
    "longitude": "double",
    "neighbourhood": "string",
    "number_of_reviews": "double",
    "review_scores_rating": "double",
    "bedrooms": "double",
    "beds": "double",
    "bed_type": "string",
    "cancellation_policy": "string",
    "cleaning_fee": "string",
    "description": "string",
    "first_review": "string",
    "host_has_profile_pic": "string",
    "host_since": "string",
    "instant_bookable": "string",
    "last_review": "string",
    "name": "string",
    "thumbnail_url": "string",
    "zipcode": "string",
}

EXPORT_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "content": "string",
}

MERGED = {
    "id": "bigint",
    "property_type": "string",
    "room_type": "string",
    "amenities": "string",
    "accommodates": "double",
    "bathrooms": "double",
    "city": "string",
    "host_identity_verified": "string",
    "host_response_rate": "string",
    "latitude": "double",
    "longitude": "double",
    "neighbourhood": "string",
    "number_of_reviews": "double",
    "review_scores_rating": "double",
    "bedrooms": "double",
    "beds": "double",
    "price": "double",
}

LISTINGS = {ROW_KEY: "bigint", **MERGED}

CLEANED = {
    **LISTINGS,
    "host_identity_verified": "boolean",
    "host_response_rate": "double",
    "has_response_rate": "int",
}

MODEL_FEATURES = {
    "property_type": "string",
    "room_type": "string",
    "accommodates": "double",
    "bathrooms": "double",
    "city": "string",
    "host_response_rate": "double",
    "neighbourhood": "string",
    "bedrooms": "double",
    "amenity_count": "int",
    "price_per_bed": "double",
    "listing_density": "bigint",
    "price_relative_to_room_type": "double",
    "log_price": "double",
    "log_number_of_reviews": "double",
}

EXAMPLES = {"example_id": "bigint", **MODEL_FEATURES, "rating_category": "string"}

SCORE_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "city": "string",
    "neighbourhood": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "int",
    "bedrooms": "int",
    "bathrooms": "int",
    "host_response_rate": "int",
    "price": "double",
    "amenity_count": "int",
    "number_of_reviews": "int",
}

SCORES = {
    "request_id": "bigint",
    "status": "string",
    "predicted": "string",
    "classes": "array<string>",
    "probabilities": "array<double>",
    **MODEL_FEATURES,
}

PREDICTIONS = {
    "prediction_id": "bigint",
    "run_id": "bigint",
    "split_name": "string",
    "city": "string",
    "room_type": "string",
    "actual": "string",
    "predicted": "string",
    "predicted_at": "timestamp",
}

MODEL_RUNS = {
    "run_id": "bigint",
    "experiment": "string",
    "model_name": "string",
    "run_status": "string",
    "started_at": "timestamp",
}

CITY_ALIASES = {"spelling": "string", "city": "string"}

# Tables in a data directory, each stored as ``<name>.parquet``.
STANDARD_TABLES = {
    "search_pages": SEARCH_PAGES,
    "listing_pages": LISTING_PAGES,
    "scraped_listings": SCRAPED,
    "bulk_listings": BULK,
    "export_files": EXPORT_FILES,
    "listings": LISTINGS,
    "city_aliases": CITY_ALIASES,
    "train_examples": EXAMPLES,
    "test_examples": EXAMPLES,
    "score_requests": SCORE_REQUESTS,
    "predictions": PREDICTIONS,
    "model_runs": MODEL_RUNS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
