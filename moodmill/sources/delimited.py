"""Parsers for delimited text lines.

Each parser adds typed columns and a validity flag to a DataFrame with a ``line`` column. Malformed
lines are never dropped and never raise an error, so that a job can quarantine them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

from moodmill.functions.ascii import drop_non_ascii
from moodmill.functions.polarity import POLARITIES
from moodmill.functions.text import WHITE_SPACE
from moodmill.functions.values import DIGITS, PLAIN_DECIMAL, parse_decimal, parse_id
from moodmill.operators.rows import with_pushdown_barrier, latest_per_key

RATING_COLUMNS = ("user_id", "movie_id", "rating")
READING_COLUMNS = ("station_id", "element", "reading")
POST_COLUMNS = (
    "polarity",
    "tweet_id",
    "created_at",
    "search_query",
    "screen_name",
    "tweet",
)
RELAY_COLUMNS = ("tweet_id", "date", "query", "user", "tweet")

_WHITE_SPACE_CHAR = f"[{WHITE_SPACE}]"

# Matches any line in full. The three capture groups are empty unless the line is a rating.
_RATING_LINE = rf"(?s)\A(?:{_WHITE_SPACE_CHAR}*+({DIGITS}){_WHITE_SPACE_CHAR}++({DIGITS}){_WHITE_SPACE_CHAR}++({PLAIN_DECIMAL})(?={_WHITE_SPACE_CHAR}|\z))?.*"

# Matches one CSV field and its trailing comma, anchored at the end of the previous match.
# Possessive quantifiers prevent backtracking, so fields of any length are safe to match.
_CSV_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def _get_field(index: int) -> Column:
    return get("fields", index)


def _parse_lines(
    lines_df: DataFrame, fields: Column, columns: dict[str, Column], is_valid: Column
) -> DataFrame:
    """Split each line into `fields` once, then derive and validate the typed `columns`."""
    parsed_df = with_pushdown_barrier(lines_df, "fields", fields).withColumns(columns)
    return parsed_df.withColumn("valid", coalesce(is_valid, lit(False))).drop("fields")


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse whitespace-separated user id, movie id and rating. Extra fields are ignored."""
    column_types = zip(RATING_COLUMNS, ("bigint", "bigint", "double"))
    columns = {
        name: _get_field(index).try_cast(data_type)
        for index, (name, data_type) in enumerate(column_types)
    }
    fields = split(regexp_replace("line", _RATING_LINE, "$1 $2 $3"), " ")
    is_valid = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return _parse_lines(lines_df, fields, columns, is_valid)


def select_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Select the typed rating columns from the valid rows."""
    return parsed_df.filter("valid").select(*RATING_COLUMNS)


def parse_titles(lines_df: DataFrame) -> DataFrame:
    """Parse pipe-separated movie id and title after removing non-ASCII characters."""
    fields = split(drop_non_ascii(col("line")), r"\|", 3)
    columns = {"movie_id": parse_id(trim(_get_field(0))), "title": _get_field(1)}
    is_valid = col("movie_id").isNotNull() & col("title").isNotNull()
    return _parse_lines(lines_df, fields, columns, is_valid)


def get_latest_titles(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate titles by ``movie_id``, keeping the row with the highest ``line_no``."""
    titles_df = parsed_df.select("movie_id", "title", "line_no")
    return latest_per_key(titles_df, "movie_id", "line_no").drop("line_no")


def build_title_lookup(lines_df: DataFrame) -> DataFrame:
    """Parse title lines and deduplicate the valid rows with `get_latest_titles`."""
    return get_latest_titles(parse_titles(lines_df).filter("valid"))


def parse_readings(lines_df: DataFrame) -> DataFrame:
    """Parse comma-separated station, date, element and reading. The date and flags are ignored."""
    columns = {
        "station_id": _get_field(0),
        "element": _get_field(2),
        "reading": parse_decimal(trim(_get_field(3))),
    }
    is_valid = (col("station_id") != "") & col("reading").isNotNull()
    return _parse_lines(lines_df, split("line", ",", 5), columns, is_valid)


def parse_labeled_posts(lines_df: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Parse strict six-field CSV, requiring a known label and a numeric id.

    Empty fields become null. With `allow_empty`, the label and the id may also be empty.
    """

    def unquote_field(index: int) -> Column:
        field = _get_field(index)
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        value = when(field.startswith('"'), unescaped).otherwise(field)
        return when(~field.isin("", '""'), value)

    # Append a newline as a sentinel field. On a malformed line, matching stops before reaching it.
    fields = regexp_extract_all(concat("line", lit(",\n,")), lit(_CSV_FIELD), 1)
    columns = {name: unquote_field(index) for index, name in enumerate(POST_COLUMNS)}
    is_known_label = columns["polarity"].isin(*map(str, POLARITIES.values()))
    columns["polarity"] = when(is_known_label, columns["polarity"].try_cast("int"))
    columns["tweet_id"] = parse_id(columns["tweet_id"])
    is_well_formed = _get_field(len(POST_COLUMNS)) == "\n"
    has_valid_label, has_valid_id = (
        col(name).isNotNull() | (unquote_field(index).isNull() & lit(allow_empty))
        for index, name in enumerate(POST_COLUMNS[:2])
    )
    return _parse_lines(
        lines_df, fields, columns, is_well_formed & has_valid_label & has_valid_id
    )


def parse_relay_lines(lines_df: DataFrame) -> DataFrame:
    """Parse five tab-separated text fields, keeping any extra tabs in the last field.

    A line is ``accepted`` when it has all five fields and a non-empty id.
    """
    columns = {name: _get_field(index) for index, name in enumerate(RELAY_COLUMNS)}
    is_valid = col("tweet").isNotNull() & (col("tweet_id") != "")
    parsed_df = _parse_lines(
        lines_df, split("line", "\t", len(RELAY_COLUMNS)), columns, is_valid
    )
    return parsed_df.withColumnRenamed("valid", "accepted")
