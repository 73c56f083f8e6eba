"""Column names of the house-price tables and topics."""

from __future__ import annotations

# Listing features in model order, and the listing label.
LISTING_FEATURES = (
    "square_footage",
    "num_bedrooms",
    "num_bathrooms",
    "year_built",
    "lot_size",
    "garage_size",
    "neighborhood_quality",
)
LISTING_LABEL = "house_price"
LISTING_ID = "listing_id"

# Dashboard names of the listing features, in the same order.
FEED_NAMES = (
    "square_footage",
    "bedrooms",
    "bathrooms",
    "year_built",
    "lot_size",
    "garage",
    "neighborhood",
)

# Census inputs in model order, and the census label (units of $100,000).
CENSUS_FEATURES = (
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "latitude",
    "longitude",
)
CENSUS_LABEL = "target"
CENSUS_ID = "block_id"
# Inputs that may not be negative on a request; latitude and longitude are free.
CENSUS_NON_NEGATIVE = CENSUS_FEATURES[:6]

SPLIT_SEED = 42
TRAIN_BUCKETS = 80  # buckets 0..79 of 100 train, the rest test
CENSUS_FIT_BUCKETS = 64  # within the census training set: 0..63 fit, 64..79 evaluate

FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_SEED = 42

RECENT_ROWS = 100  # the dashboard and error monitors keep the last 100 records
FEED_ROWS = 50  # the feed serves the newest 50

TABLES = (
    "listings",
    "census_blocks",
    "upload_lines",
    "form_requests",
    "listing_requests",
    "prediction_messages",
    "census_requests",
    "result_messages",
    "scoring_progress",
)
