"""Domain constants for rental listings: column groups, class labels and city aliases."""

SEED = 42

SITE_ROOT = "https://stays.example"
LISTINGS_PER_CRAWL = 200

RATING = "review_scores_rating"
RATING_CLASS = "rating_category"

# Rating classes in ascending order, and the lower bounds of the second, third and fourth.
RATING_CLASSES = ("Low Rating", "Medium Rating", "High Rating", "Very High Rating")
RATING_THRESHOLDS = (3.0, 4.51, 4.91)
LOW, MEDIUM, HIGH, VERY_HIGH = RATING_CLASSES

# Short class names used in column names.
CLASS_STEMS = {LOW: "low", MEDIUM: "medium", HIGH: "high", VERY_HIGH: "very_high"}

ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room")
ENTIRE_HOME, PRIVATE_ROOM, SHARED_ROOM = ROOM_TYPES

# Maps source spellings of the six cities to their canonical names.
CITY_SPELLINGS = {
    "NYC": "New York",
    "New York City": "New York",
    "New York, NY": "New York",
    "New York, NY, USA": "New York",
    "LA": "Los Angeles",
    "Los Angeles, CA": "Los Angeles",
    "Los Angeles, CA, USA": "Los Angeles",
    "SF": "San Francisco",
    "San Francisco, CA": "San Francisco",
    "San Francisco, CA, USA": "San Francisco",
    "DC": "Washington DC",
    "Washington": "Washington DC",
    "Washington, DC": "Washington DC",
    "Washington, DC, USA": "Washington DC",
    "Washington DC, USA": "Washington DC",
    "Chicago, IL": "Chicago",
    "Chicago, IL, USA": "Chicago",
    "Boston, MA": "Boston",
    "Boston, MA, USA": "Boston",
}

# Inclusive (min, max) bounds for valid values.
VALID_RANGES = {
    "price": (10.0, 10000.0),
    "review_scores_rating": (0.0, 5.0),
    "accommodates": (1.0, 16.0),
    "bathrooms": (0.0, 10.0),
    "bedrooms": (0.0, 12.0),
    "beds": (0.0, 20.0),
    "number_of_reviews": (0.0, 10000.0),
    "host_response_rate": (0.0, 100.0),
    "latitude": (24.0, 50.0),
    "longitude": (-125.0, -66.0),
}

# Numeric and categorical columns of a merged listing, in report order.
NUMERIC_COLUMNS = (
    "price",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "number_of_reviews",
    "host_response_rate",
    "review_scores_rating",
    "latitude",
    "longitude",
)
CATEGORICAL_COLUMNS = (
    "property_type",
    "room_type",
    "city",
    "host_identity_verified",
    "neighbourhood",
)

# Model features, in feature vector order.
TEXT_FEATURES = ("property_type", "room_type", "city", "neighbourhood")
NUMERIC_FEATURES = (
    "accommodates",
    "bathrooms",
    "bedrooms",
    "host_response_rate",
    "amenity_count",
    "price_per_bed",
    "listing_density",
    "price_relative_to_room_type",
    "log_price",
    "log_number_of_reviews",
)
