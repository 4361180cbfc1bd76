"""Data profiling for the landing table and its source files."""

from pyspark.sql import DataFrame

from touchline.functions.calendar import feed_type, season_start_year
from touchline.functions.json_text import is_json_number, is_json_string, json_members
from touchline.functions.sql import exprs
from touchline.operators.groups import deduplicate, window, rollup_with_levels
from touchline.schemas import FILE_COLUMNS, LEAGUE_SEASON


def load_summary(landing: DataFrame) -> DataFrame:
    """Count rows and loads per file, per feed and overall."""
    loads = (
        landing.selectExpr(
            f"{feed_type('season_code')} AS feed", "source_url", "loaded_at"
        )
        .groupBy("source_url", "loaded_at")
        .agg(
            *exprs(
                "count_if(feed = 'main') AS main", "count_if(feed = 'extra') AS extra"
            )
        )
    )
    # A load with rows from both feeds is counted once per feed, but only once in the total.
    per_feed = loads.selectExpr(
        "source_url",
        "loaded_at",
        "stack(2, 'main', main, true, 'extra', extra, main = 0) AS (feed, landed, is_first_feed)",
    ).filter("landed > 0")
    measures = (
        "coalesce(sum(landed), 0) AS row_count",
        "if(grouping(feed) = 1, count_if(is_first_feed), count(landed)) AS loads",
        "max(loaded_at) AS last_loaded_at",
    )
    return rollup_with_levels(
        per_feed, {"feed": "feed", "source_url": "file"}, measures
    )


def compute_column_coverage(landing: DataFrame) -> DataFrame:
    """Compute the non-null rate of each source column per league season, aggregating before unpivoting."""
    counts = landing.groupBy(*LEAGUE_SEASON).agg(
        *exprs(
            "count(*) AS row_count",
            *(f"count({name}) AS {name}" for name in FILE_COLUMNS),
        )
    )
    per_column = counts.unpivot(
        [*LEAGUE_SEASON, "row_count"], None, "column_name", "filled_rows"
    )
    return per_column.selectExpr(
        *LEAGUE_SEASON,
        "column_name",
        "row_count",
        "filled_rows",
        "filled_rows / row_count AS filled_share",
    )


def profile_extra_columns(landing: DataFrame) -> DataFrame:
    """Profile each field in ``_extra_columns``: frequency, numeric range and maximum string length."""
    fields = landing.filter("_extra_columns IS NOT NULL").selectExpr(
        "league_code",
        f"explode({json_members('_extra_columns')}) AS (column_name, value)",
    )
    values = fields.filter(
        "NOT is_variant_null(value) AND value IS NOT NULL"
    ).selectExpr(
        "league_code",
        "column_name",
        f"if({is_json_number('value')}, try_cast(value AS DOUBLE), NULL) AS number",
        f"if({is_json_string('value')}, length(cast(value AS STRING)), NULL) AS text_length",
    )
    measures = exprs(
        "count(*) AS row_count",
        "count(DISTINCT league_code) AS leagues",
        "count(number) AS number_rows",
        "min(number) AS min_number",
        "max(number) AS max_number",
        "max(text_length) AS longest_text",
    )
    return values.groupBy("column_name").agg(*measures)


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Find columns 'added' or 'removed' since a league's previous season, using each season's latest file."""
    with_start_year = headers.selectExpr(
        "*", f"{season_start_year('season_code')} AS start_year"
    ).filter("start_year IS NOT NULL")
    latest = deduplicate(
        with_start_year, LEAGUE_SEASON, ["fetched_at DESC", "file_id DESC"]
    )
    league_window = window(["league_code"], ["start_year", "season_code"])
    with_previous = latest.selectExpr(
        "*", f"lag(struct(season_code, names)) OVER ({league_window}) AS previous"
    )
    changed_columns = "concat(array_except(names, previous.names), array_except(previous.names, names))"
    return with_previous.selectExpr(
        "*", f"explode({changed_columns}) AS column_name"
    ).selectExpr(
        *LEAGUE_SEASON,
        "column_name",
        "previous.season_code AS previous_season_code",
        "if(array_contains(names, column_name), 'added', 'removed') AS change",
    )
