"""Deduplicate and clean landing rows into one row per played match.

Files are reloaded repeatedly, so a match has many landing rows. Deduplication keeps the row from the latest load.
Ties within a load are broken by the remaining columns in schema order, which makes the result independent of
partitioning and arrival order.

Ordering by every column would force every job to read and shuffle every column. However, rows that tie up to a given
column are equivalent for a job that reads no later column, so these functions prune columns using ``through``:
the last landing column that the caller needs.

Rows are grouped by the plain-text match key. Its MD5 hash does not compress, so it is added only after the shuffle.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from touchline.functions.calendar import parse_match_date
from touchline.functions.matches import IS_PLAYED, MATCH_ID, MATCH_KEY
from touchline.functions.sql import exprs
from touchline.operators.groups import (
    deduplicate,
    deduplicate_by_file_position,
    deduplicate_by_range,
    window,
)
from touchline.operators.key_sets import bloom_place
from touchline.operators.positions import POSITION_EXPRS
from touchline.schemas import LANDING_COLUMNS, STATISTIC_COLUMNS

# Common values for ``through``.
LAST_FULL_TIME_COLUMN = "ftr"
LAST_HALF_TIME_COLUMN = "htr"
LAST_STATISTIC_COLUMN = "ar"
LAST_ODDS_COLUMN = "avga"
LAST_LANDING_COLUMN = "_extra_columns"

# A common value for ``cluster_by``. Lets team and season aggregations do most of their work before the shuffle.
LEAGUE_YEAR = "hash(league_code, year(add_months(match_date, -6)))"

# Below this range a shuffle is faster. Above it, the row positions are too large to broadcast.
_IN_PLACE_ROWS = range(500_000, 230_000_000)

# Minimum rows per task and season. Below this, shuffling partial aggregates costs more than shuffling the matches.
_ROWS_TOGETHER = 40

VENUES = ("home", "away")
STATISTIC_NAMES = ("shots", "shots_on_target", "fouls", "corners", "yellows", "reds")
MATCH_STATISTICS = tuple(
    f"{venue}_{name}" for name in STATISTIC_NAMES for venue in VENUES
)

# Odds sources included in staging, mapped to their landing column prefix.
_ODDS_SOURCES = {"b365": "b365", "pinnacle": "ps", "avg": "avg", "max": "max"}

# Staged columns in output order, mapped to their source columns.
STAGED_TO_RAW_COLUMNS = {
    "match_id": "match_id",
    "league_code": "league_code",
    "season_code": "season_code",
    "div": "div",
    "match_date": "date",
    "kick_off_time": "time",
    "home_team": "hometeam",
    "away_team": "awayteam",
    "home_goals_ft": "fthg",
    "away_goals_ft": "ftag",
    "result_ft": "ftr",
    "home_goals_ht": "hthg",
    "away_goals_ht": "htag",
    "result_ht": "htr",
    "referee": "referee",
    **dict(zip(MATCH_STATISTICS, STATISTIC_COLUMNS, strict=True)),
    **{
        f"odds_{outcome}_{source}": prefix + outcome[0]
        for source, prefix in _ODDS_SOURCES.items()
        for outcome in ("home", "draw", "away")
    },
    "loaded_at": "loaded_at",
}

# Cleaning expressions by landing column; all other columns are only renamed.
CLEANING_EXPRS = {
    "date": parse_match_date("date"),
    "hometeam": "trim(hometeam)",
    "awayteam": "trim(awayteam)",
    "referee": "trim(referee)",
}


def get_landing_columns(through: str) -> tuple[str, ...]:
    """Return the landing columns up to and including ``through``."""
    return LANDING_COLUMNS[: LANDING_COLUMNS.index(through) + 1]


def get_precedence_columns(through: str) -> list[str]:
    """Return the columns used to rank duplicate rows, in priority order. Greater values take precedence."""
    return [
        "loaded_at",
        *(name for name in get_landing_columns(through) if name != "loaded_at"),
    ]


def get_dedup_order(through: str) -> list[str]:
    """Return the sort expressions for deduplication. The row to keep sorts first."""
    return [f"{name} DESC" for name in get_precedence_columns(through)]


def played_rows(landing_df: DataFrame) -> DataFrame:
    """Filter to landing rows that have both teams and a home score, and add ``match_id``."""
    return landing_df.filter(IS_PLAYED).selectExpr(f"{MATCH_ID} AS match_id", "*")


def get_latest_rows(
    landing_df: DataFrame,
    through: str = LAST_LANDING_COLUMN,
    cluster_by: str | None = None,
    tiebreakers: Collection[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Return the latest landing row for each played match, with its raw values and ``match_id``.

    ``cluster_by`` is an expression over ``league_code`` and ``match_date``. If given, the deduplication shuffle also
    co-locates matches with the same value, and ``landing_df`` is scanned more than once. ``tiebreakers`` are extra
    columns to keep, sorted ascending to break ties between otherwise equal rows.

    Set ``is_stored`` when ``landing_df`` is read directly from Parquet and ``cluster_by`` is used only to co-locate
    seasons. A large table that is already clustered by season is then not repartitioned.
    """
    return _with_match_id(
        _get_latest_by_key(landing_df, through, cluster_by, tiebreakers, is_stored)
    )


def clean_matches(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map keyed landing rows to the staging schema, parsing dates and trimming names.

    ``extra_exprs`` are additional expressions over the landing columns to include in the output.
    """
    return df.selectExpr(*_staged_column_exprs(df.columns), *extra_exprs)


def stage_matches(
    landing_df: DataFrame,
    through: str = LAST_ODDS_COLUMN,
    cluster_by: str | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Return one cleaned row per played match, staging only the landing columns up to ``through``."""
    return clean_matches(
        get_latest_rows(landing_df, through, cluster_by, is_stored=is_stored)
    )


def stage_matches_with_counts(landing_df: DataFrame) -> DataFrame:
    """Stage matches and add ``landed_rows``, each match's count of played rows before deduplication."""
    counts_df = (
        landing_df.filter(IS_PLAYED)
        .groupBy(*exprs(f"{MATCH_KEY} AS _key"))
        .agg(*exprs("count(*) AS landed_rows"))
    )
    joined_df = _get_latest_by_key(landing_df, LAST_ODDS_COLUMN).join(
        counts_df.hint("merge"), "_key"
    )
    return clean_matches(_with_match_id(joined_df), "landed_rows")


def build_staging_view_sql(landing_table: str, is_large: bool = False) -> str:
    """Build the SQL for a view equivalent to ``stage_matches`` over a catalog table.

    For a large table, the view first builds a bounded-size Bloom filter of duplicate key hashes. Only rows that match
    the filter are sorted and shuffled. All other rows are already unique by match key.
    """
    played_sql = (
        f"(SELECT {MATCH_KEY} AS _key, * FROM {landing_table} WHERE {IS_PLAYED})"
    )
    rank_expr = f"row_number() OVER ({window(['_key'], get_dedup_order(LAST_ODDS_COLUMN))}) AS _rank"
    ranked_sql = f"SELECT *, {rank_expr} FROM {played_sql}"
    if is_large:
        word_index, bit_mask = bloom_place("_hash")
        hashed_sql = f"(SELECT xxhash64(_key) AS _hash, * FROM {played_sql})"
        duplicates_sql = (
            f"(SELECT _hash FROM {hashed_sql} GROUP BY _hash HAVING count(*) > 1)"
        )
        probed_sql = f"""(
            SELECT /*+ BROADCAST(words) */ landed.*, (({bit_mask}) & ~coalesce(_bits, 0L)) = 0 AS _may_repeat
            FROM {hashed_sql} AS landed
            LEFT JOIN (SELECT {word_index} AS _word, bit_or({bit_mask}) AS _bits FROM {duplicates_sql} GROUP BY {word_index}) AS words
            ON {word_index} = _word
        )"""
        ranked_sql = f"""SELECT *, {rank_expr} FROM {probed_sql} WHERE _may_repeat
            UNION ALL SELECT *, 1 AS _rank FROM {probed_sql} WHERE NOT _may_repeat"""
    return f"""
        SELECT {", ".join(_staged_column_exprs(STAGED_TO_RAW_COLUMNS.values()))}
        FROM (SELECT md5(_key) AS match_id, * FROM ({ranked_sql}) WHERE _rank = 1)"""


def _get_latest_by_key(
    landing_df: DataFrame,
    through: str,
    cluster_by: str | None = None,
    tiebreakers: Collection[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    skip_shuffle = (
        is_stored and cluster_by is not None and _can_skip_shuffle(landing_df)
    )
    columns = (
        *get_landing_columns(through),
        *tiebreakers,
        *(POSITION_EXPRS if skip_shuffle else ()),
    )
    played_df = landing_df.filter(IS_PLAYED).selectExpr(
        f"{MATCH_KEY} AS _key", *columns
    )
    order_by = [*get_dedup_order(through), *tiebreakers]
    if cluster_by is None:
        return deduplicate(played_df, ["_key"], order_by)
    # Hyphens can cause key collisions across leagues or dates, so parse both values from the key itself.
    slash_pos = "instr(_key, '/')"
    league_expr = f"left(_key, {slash_pos} - 4)"
    date_expr = f"substring_index(substr(_key, {slash_pos} - 2, 10), '-', 1)"
    temp_names = {"league_code": "_league_code", "date": "_date"}
    clustered_df = (
        played_df.withColumnsRenamed(temp_names)
        .selectExpr("*", f"{league_expr} AS league_code", f"{date_expr} AS date")
        .selectExpr("*", f"{CLEANING_EXPRS['date']} AS match_date")
        .selectExpr(
            *(f"{temp_names.get(name, name)} AS {name}" for name in played_df.columns),
            f"{cluster_by} AS _cluster",
        )
    )
    if skip_shuffle:
        return deduplicate_by_file_position(
            clustered_df, "_cluster", "_key", order_by
        ).drop("_cluster")
    return deduplicate_by_range(
        clustered_df, "_cluster", ["_key"], order_by, within=league_expr
    ).drop("_cluster")


def _can_skip_shuffle(landing_df: DataFrame) -> bool:
    """Check that the row count is in range and partitions hold enough rows per season for map-side aggregation."""
    if (row_count := landing_df.count()) not in _IN_PLACE_ROWS:
        return False
    partition_seasons_df = landing_df.selectExpr(
        "xxhash64(spark_partition_id(), league_code, season_code) AS piece"
    )
    return (
        row_count
        >= _ROWS_TOGETHER
        * partition_seasons_df.selectExpr("approx_count_distinct(piece)").first()[0]
    )


def _with_match_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("md5(_key) AS match_id", "* EXCEPT (_key)")


def _staged_column_exprs(available_columns: Collection[str]) -> list[str]:
    return [
        f"{CLEANING_EXPRS.get(raw, raw)} AS {name}"
        for name, raw in STAGED_TO_RAW_COLUMNS.items()
        if raw in available_columns
    ]
