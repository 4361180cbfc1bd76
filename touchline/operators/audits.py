"""Data quality audits for issues in the landing data that the declared checks cannot detect."""

from pyspark.sql import DataFrame

from touchline.functions.calendar import ALL_SEASONS, parse_date_lenient
from touchline.functions.matches import (
    HAS_BAD_DATE,
    IS_PLAYED,
    UNPLAYED_REASON,
    is_result_code,
)
from touchline.functions.sql import exprs
from touchline.operators.groups import window, window_by_group, with_group_aggregates
from touchline.operators.staging import (
    MATCH_STATISTICS,
    VENUES,
    LAST_LANDING_COLUMN,
    get_dedup_order,
    played_rows,
)
from touchline.runtime import checkpoint
from touchline.schemas import LANDING_COLUMNS, LEAGUE_SEASON, TEAM_SEASON

DROP_REASONS = ("no_team", "no_score", "superseded")


def _result_mismatch_expr(period: str) -> str:
    home = f"home_goals_{period}"
    away = f"away_goals_{period}"
    expected_result = f"CASE WHEN {home} > {away} THEN 'H' WHEN {home} = {away} THEN 'D' WHEN {home} < {away} THEN 'A' END"
    return (
        f"{is_result_code(f'result_{period}')} AND result_{period} != {expected_result}"
    )


_GOAL_COLUMNS = tuple(
    f"{venue}_goals_{period}" for period in ("ft", "ht") for venue in VENUES
)
SCORE_CHECKS = {
    "full_time_result": _result_mismatch_expr("ft"),
    "half_time_result": _result_mismatch_expr("ht"),
    "half_time_goals": " OR ".join(
        f"{venue}_goals_ht > {venue}_goals_ft" for venue in VENUES
    ),
    "shots_on_target": " OR ".join(
        f"{venue}_shots_on_target > {venue}_shots" for venue in VENUES
    ),
    "negative_count": f"least({', '.join((*_GOAL_COLUMNS, *MATCH_STATISTICS))}) < 0",
}


def find_duplicate_match_keys(landing: DataFrame) -> DataFrame:
    """Find match keys landed more than once. ``rows_at_latest`` above 1 indicates a tie on the latest load time."""
    counts_per_load = (
        played_rows(landing)
        .groupBy("match_id", "loaded_at")
        .agg(*exprs("count(*) AS landed"))
    )
    agg_exprs = exprs(
        "sum(landed) AS occurrences",
        "count(*) AS loads",
        "max_by(landed, loaded_at) AS rows_at_latest",
    )
    return counts_per_load.groupBy("match_id").agg(*agg_exprs).filter("occurrences > 1")


def find_dropped_rows(landing: DataFrame) -> DataFrame:
    """Return the full landing rows that staging drops, with the drop reason in ``fate``."""
    unplayed = landing.filter(f"NOT {IS_PLAYED}").selectExpr(
        *LANDING_COLUMNS, f"{UNPLAYED_REASON} AS fate"
    )
    ranked = window_by_group(
        played_rows(landing), ["match_id"], get_dedup_order(LAST_LANDING_COLUMN)
    )
    return unplayed.unionByName(
        ranked.filter("row_no > 1").selectExpr(*LANDING_COLUMNS, "'superseded' AS fate")
    )


def reconcile_staging_counts(landing: DataFrame, dropped_rows: DataFrame) -> DataFrame:
    """Count the rows landed, dropped for each reason and retained, per league season."""
    tagged_rows = landing.selectExpr(*LEAGUE_SEASON, "'landed' AS fate").unionByName(
        dropped_rows.select(*LEAGUE_SEASON, "fate")
    )
    agg_exprs = exprs(
        "count_if(fate = 'landed') AS landed_rows",
        *(f"count_if(fate = '{reason}') AS {reason}" for reason in DROP_REASONS),
        "sum(if(fate = 'landed', 1, -1)) AS kept",
    )
    return tagged_rows.groupBy(*LEAGUE_SEASON).agg(*agg_exprs)


def find_unparsable_dates(deduped_landing: DataFrame) -> DataFrame:
    """Summarise the date formats in the deduplicated landing rows that staging cannot parse, per source file.

    ``shape`` is the date string with each digit replaced by 9. ``repairable`` counts the dates that parse leniently.
    """
    unparsable = deduped_landing.filter(f"date IS NOT NULL AND {HAS_BAD_DATE}")
    pattern_expr = "translate(date, '012345678', '999999999') AS shape"
    agg_exprs = exprs(
        "count(*) AS matches",
        f"count({parse_date_lenient('date')}) AS repairable",
        "min(date) AS example",
    )
    return unparsable.groupBy(*exprs("source_url", pattern_expr)).agg(*agg_exprs)


def find_near_duplicate_matches(matches: DataFrame) -> DataFrame:
    """Find staged matches with the same league, date and teams (ignoring case), and identify the one to keep."""
    fixture_key = ["league_code", "match_date", "home", "away"]
    normalised = checkpoint(
        matches.filter("match_date IS NOT NULL").selectExpr(
            "match_id",
            "league_code",
            "match_date",
            "lower(home_team) AS home",
            "lower(away_team) AS away",
            "struct(home_goals_ft, away_goals_ft) AS score",
            "TIMESTAMP_NTZ '1970-01-01' - loaded_at AS age",
        )
    )
    agg_exprs = ("count(*) AS copies", "min(struct(age, match_id, score)) AS keep")
    return with_group_aggregates(
        normalised, fixture_key, *agg_exprs, having="copies > 1"
    ).selectExpr(
        "match_id",
        "league_code",
        "match_date",
        "copies",
        "keep.match_id AS keep_match_id",
        "score <=> keep.score AS same_score",
    )


def find_season_overlaps(landing: DataFrame) -> DataFrame:
    """Find matches listed under multiple seasons, with one row per season and a flag on the one staging keeps."""
    match_seasons = (
        played_rows(landing)
        .groupBy("match_id", "season_code", "league_code")
        .agg(*exprs("count(*) AS landed_rows", "max(loaded_at) AS loaded_at"))
    )
    ranked = match_seasons.selectExpr(
        "*",
        f"row_number() OVER ({window(['match_id'], get_dedup_order('season_code'))}) = 1 AS is_kept",
        f"count(*) OVER ({window(['match_id'])}) AS seasons",
    )
    return (
        ranked.filter("seasons > 1")
        .drop("seasons")
        .withColumnRenamed("loaded_at", "last_loaded_at")
    )


def check_score_consistency(matches: DataFrame) -> DataFrame:
    """Check that scores, results and statistics agree, returning one row per staged match and failed check."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in SCORE_CHECKS.items()
    )
    check_results = matches.selectExpr(
        "match_id", f"explode(array({check_exprs})) AS problem", *LEAGUE_SEASON
    )
    return check_results.filter("problem IS NOT NULL")


def check_fixture_completeness(matches: DataFrame) -> DataFrame:
    """Compare each league season with a full double round robin. Missing fixtures are counted but not listed."""
    fixtures = (
        matches.filter(f"season_code != '{ALL_SEASONS}' AND home_team != away_team")
        .groupBy(*LEAGUE_SEASON, "home_team", "away_team")
        .agg(*exprs("count(*) AS meetings"))
    )
    team_fixtures = fixtures.selectExpr(
        "*", "explode(array(home_team, away_team)) AS team"
    )
    team_counts = team_fixtures.groupBy(*TEAM_SEASON).agg(
        *exprs(
            "sum(meetings) AS played",
            "count_if(team = home_team) AS hosted",
            "count_if(team = home_team AND meetings > 1) AS hosted_again",
        )
    )
    season_counts = team_counts.groupBy(*LEAGUE_SEASON).agg(
        *exprs(
            "count(*) AS teams",
            "sum(played) DIV 2 AS matches",
            "count(*) * (count(*) - 1) AS expected_fixtures",
            "count(*) * (count(*) - 1) - sum(hosted) AS missing_fixtures",
            "sum(hosted_again) AS repeated_fixtures",
            "min(played) AS fewest_played",
            "max(played) AS most_played",
        )
    )
    return season_counts.selectExpr(
        "*", "missing_fixtures = 0 AND repeated_fixtures = 0 AS is_complete"
    )
