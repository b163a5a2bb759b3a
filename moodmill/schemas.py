"""Explicit schemas for the inputs and stored collections. Schema inference is never used."""

POST_FIELDS = (
    "polarity int, tweet_id bigint, created_at string, search_query string, "
    "screen_name string, tweet string"
)
LABELED_POSTS = f"row_no bigint, {POST_FIELDS}"
ARCHIVES = "archive_id bigint, file_name string, zip_bytes binary"
STOP_WORDS = "word string"

FILE_LINES = "file_name string, line string"
NUMBERED_LINES = "line_no bigint, line string"
ARRIVING_LINES = "arrival_id bigint, received_at timestamp, line string"
RATINGS = "user_id bigint, movie_id bigint, rating double"
TITLES = "movie_id bigint, title string"
READINGS = "station_id string, element string, reading double"
MATCHES = "arrival_id bigint, tweet_id bigint, by_keyword boolean, by_place boolean"
PARSED_LINES = (
    "arrival_id bigint, tweet_id string, date string, query string, user string, tweet string, "
    "accepted boolean"
)

CUSTOMERS = "customer_id string, full_name string, address string"
STORED_CUSTOMERS = f"{CUSTOMERS}, write_no bigint"
CUSTOMER_WRITES = f"write_no bigint, batch_id bigint, {CUSTOMERS}"

LABEL_TABLE = "label_id double, label_predicted int"
SCORED_POSTS = (
    "_id string, date string, query string, user string, tweet string, "
    "polarity string, probability float"
)
STORED_POSTS = f"{SCORED_POSTS}, arrival_id bigint"
STORED_TEST_POSTS = "_id string, date string, user string, tweet string, label_predicted string, probability float"
