"""Build the source file manifest for a full load and track ingestion progress."""

from pyspark.sql import DataFrame

from touchline.functions.calendar import ALL_SEASONS, season_code
from touchline.functions.sql import exprs, literal

BASE_URL = "https://feed.example"
MAIN_FOLDER = "seasons"
EXTRA_FOLDER = "new"

FIRST_YEAR = 1993
LAST_YEAR = 2025


def build_source_manifest(
    feeds: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    base_url: str = BASE_URL,
    main_folder: str = MAIN_FOLDER,
) -> DataFrame:
    """List the expected files: one per season for a 'main' league, and a single file for an 'extra' league.

    Season start years range from ``first_year`` to ``last_year``, inclusive.
    """
    seasons_expr = (
        f"sequence({first_year}, {last_year})" if first_year <= last_year else "array()"
    )
    years_expr = f"CASE feed WHEN 'main' THEN {seasons_expr} WHEN 'extra' THEN array(int(NULL)) END"
    season_code_expr = season_code("start_year")
    folder_expr = f"if(feed = 'main', concat({literal(main_folder)}, '/', {season_code_expr}), '{EXTRA_FOLDER}')"
    return feeds.selectExpr(
        "league_code", "feed", f"explode({years_expr}) AS start_year"
    ).selectExpr(
        "league_code",
        f"if(feed = 'main', {season_code_expr}, '{ALL_SEASONS}') AS season_code",
        "feed",
        "start_year",
        f"concat({literal(base_url.rstrip('/'))}, '/', {folder_expr}, '/', league_code, '.csv') AS source_url",
    )


def compute_manifest_coverage(
    manifest: DataFrame, landing: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return ingestion metrics and state for every URL in the manifest, landing table or downloads."""
    expected_urls = manifest.selectExpr("source_url", "true AS listed")
    row_counts = landing.groupBy("source_url").agg(*exprs("count(*) AS landed"))
    attempts = downloads.selectExpr(
        "source_url", "struct(fetched_at, file_id, http_status) AS attempt"
    )
    combined_df = expected_urls.unionByName(
        row_counts, allowMissingColumns=True
    ).unionByName(attempts, allowMissingColumns=True)
    url_stats = combined_df.groupBy("source_url").agg(
        *exprs(
            "count(listed) > 0 AS is_expected",
            "coalesce(sum(landed), 0) AS landed_rows",
            "count(attempt) AS attempts",
            "max(attempt).http_status AS last_http_status",
        )
    )
    state_expr = """CASE WHEN landed_rows > 0 THEN 'landed'
        WHEN attempts = 0 THEN 'never_tried'
        WHEN last_http_status = 200 THEN 'downloaded'
        WHEN last_http_status = 404 THEN 'not_published'
        ELSE 'retry' END"""
    return url_stats.selectExpr("*", f"{state_expr} AS state")
