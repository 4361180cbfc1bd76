"""Warehouse table definitions, grouped by layer."""

from touchline.functions.calendar import season_start_year
from touchline.plans import descriptions
from touchline.schemas import LEAGUE_SEASON
from touchline.sources.warehouse import PartitionLayout, Table

# A correction affects one league and new results affect recent years, so partition by both league and period.
YEARS_PER_PARTITION = 5


def _period_expr(year_expr: str) -> str:
    return f"coalesce({year_expr} DIV {YEARS_PER_PARTITION}, 0)"


# League and date are part of the match key, so a correction never moves a match to another partition.
BY_MATCH_DATE = PartitionLayout(
    ("league_code", "match_date"), _period_expr("year(match_date)")
)
BY_SEASON = PartitionLayout(
    LEAGUE_SEASON, _period_expr(season_start_year("season_code"))
)
BY_LEAGUE = PartitionLayout(("league_code",))
BY_REFEREE = PartitionLayout(("referee",))
BY_LOAD_YEAR = PartitionLayout(("feed", "window_start"), "year(window_start)")

LANDING = Table(
    "raw",
    "raw_matches",
    description="Every line of every loaded results file, once for each time that the file was loaded.",
    columns=descriptions.RAW_MATCHES,
)
LEAGUES = Table(
    "raw",
    "leagues",
    description="The hand-kept list of leagues.",
    columns=descriptions.LEAGUES,
)
LOAD_LOG = Table(
    "raw",
    "load_log",
    description="What became of each download, and the columns it was read under.",
)
COMPACTED_LANDING = Table(
    "raw",
    "raw_matches_compacted",
    description="The landed rows without superseded loads.",
)
BACKFILLED_LANDING = Table(
    "raw", "raw_matches_backfilled", description="The landed rows with over/under odds."
)
REPAIRED_LANDING = Table(
    "raw",
    "raw_matches_repaired",
    description="The landed rows with one spelling of everything.",
)
REPAIR_LOG = Table(
    "raw",
    "repair_log",
    description="Each value that the repair changed in a landed row.",
)
ACCEPTED_ROWS = Table(
    "raw", "accepted_rows", description="Streamed rows that passed the quality gate."
)
QUARANTINE = Table(
    "raw",
    "quarantine",
    description="Streamed rows that the quality gate set aside, with the reason.",
)

STAGE_MATCHES = Table(
    "staging",
    "stage_matches",
    description="One cleaned row per played match, from its latest load.",
    columns=descriptions.STAGE_MATCHES,
)
TEAM_MATCHES = Table(
    "staging",
    "team_matches",
    BY_MATCH_DATE,
    "Each match twice, once as each side saw it.",
    descriptions.TEAM_MATCHES,
)
LEFT_OUT_ROWS = Table(
    "staging",
    "left_out_rows",
    description="The landed rows that staging drops, with the reason.",
)
CURRENT_MATCHES = Table(
    "staging",
    "current_matches",
    BY_MATCH_DATE,
    "The staged matches that loads are merged into.",
)
REFEREE_STINTS = Table(
    "staging",
    "referee_stints",
    BY_REFEREE,
    "Each referee's sums per league and season.",
)
REFRESH_PROGRESS = Table(
    "staging",
    "refresh_progress",
    description="The landing version that was last refreshed from.",
)

TEAM_SEASONS = Table(
    "analytics",
    "team_seasons",
    BY_SEASON,
    "A team's record in one league and season.",
    descriptions.TEAM_SEASONS,
)
LEAGUE_TABLES = Table(
    "analytics",
    "league_tables",
    BY_SEASON,
    "Team seasons ranked within their league.",
    descriptions.LEAGUE_TABLES,
)
LIVE_STANDINGS = Table(
    "analytics",
    "live_standings",
    BY_SEASON,
    "Short league tables that a stream keeps.",
    descriptions.LEAGUE_TABLES,
)
HEAD_TO_HEAD = Table(
    "analytics",
    "head_to_head",
    BY_LEAGUE,
    "Two clubs that met at least twice in a league.",
    descriptions.HEAD_TO_HEAD,
)
REFEREE_STATS = Table(
    "analytics",
    "referee_stats",
    BY_REFEREE,
    "A referee's career of ten matches or more.",
    descriptions.REFEREE_STATS,
)

QUALITY_REPORT = Table(
    "monitoring",
    "quality_report",
    description="The violations that each declared check found.",
)
LANDING_SKETCHES = Table(
    "monitoring",
    "landing_sketches",
    description="Sketches of each season's distinct values.",
)
HOURLY_LOADS = Table(
    "monitoring",
    "hourly_loads",
    BY_LOAD_YEAR,
    "Landed and unusable rows per feed and hour.",
)
LOAD_SESSIONS = Table(
    "monitoring",
    "load_sessions",
    BY_LEAGUE,
    "Each league's runs of loads without a long pause.",
)
REPORTED_SCORES = Table(
    "monitoring",
    "reported_scores",
    BY_MATCH_DATE,
    "The distinct scores reported for each match.",
)
SCORE_CONFLICTS = Table(
    "monitoring",
    "score_conflicts",
    description="Each two different scores of one match.",
)
