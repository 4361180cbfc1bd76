"""League tables: positions and zones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.sql import literal, sql_literals
from touchline.operators.groups import window_by_group
from touchline.operators.seasons import aggregate_team_records
from touchline.operators.sides import team_matches
from touchline.runtime import COMPRESSION, materialize_to_parquet
from touchline.schemas import LEAGUE_SEASON

# Descending order puts nulls last. Team name is the final tiebreaker, so positions are unique.
TABLE_ORDER = ("total_points DESC", "goal_difference DESC", "goals_for DESC", "team")


@dataclass(frozen=True)
class ZoneRule:
    """Rule that assigns ``zone`` to the ``top`` and ``bottom`` positions in ``leagues`` (all leagues if empty)."""

    zone: str
    top: int = 0
    bottom: int = 0
    leagues: tuple[str, ...] = ()

    def condition(self) -> str:
        """Return the SQL predicate for the ranked rows that this rule applies to."""
        predicate = (
            f"(position <= {self.top} OR position > teams_in_league - {self.bottom})"
        )
        return (
            f"{predicate} AND league_code IN ({sql_literals(self.leagues)})"
            if self.leagues
            else predicate
        )


# Top divisions with four and three Champions League places, respectively.
MAJOR_LEAGUES = ("E0", "SP1", "D1", "I1", "F1")
OTHER_EUROPEAN_LEAGUES = ("N1", "P1", "B1", "T1", "G1", "SC0")

ZONE_RULES = (
    ZoneRule("Champions League", top=4, leagues=MAJOR_LEAGUES),
    ZoneRule("Champions League", top=3, leagues=OTHER_EUROPEAN_LEAGUES),
    ZoneRule("Europa League", top=6, leagues=MAJOR_LEAGUES),
    ZoneRule("Relegation", bottom=3),
)
DEFAULT_ZONE = "Mid-table"
ZONES = (*dict.fromkeys(rule.zone for rule in ZONE_RULES), DEFAULT_ZONE)


def rank_teams(
    records_df: DataFrame, group: Sequence[str] = LEAGUE_SEASON, is_stored: bool = False
) -> DataFrame:
    """Add each team's ``position`` within ``group``, and the group's size as ``teams_in_league``.

    The input is scanned twice, so that a league too large for one task can be detected and ranked in ranges. Unless
    ``is_stored`` is set, it is first materialized to temporary Parquet files.
    """
    ranked_df = window_by_group(
        records_df if is_stored else materialize_to_parquet(records_df, COMPRESSION),
        group,
        TABLE_ORDER,
    )
    return ranked_df.selectExpr(
        *records_df.columns, "int(row_no) AS position", "group_rows AS teams_in_league"
    )


def assign_zones(
    ranked_df: DataFrame, rules: Sequence[ZoneRule] = ZONE_RULES
) -> DataFrame:
    """Add the ``zone`` of the first rule that applies to each position."""
    zone_exprs = [
        f"if({rule.condition()}, {literal(rule.zone)}, NULL)" for rule in rules
    ]
    return ranked_df.selectExpr(
        "*", f"coalesce({', '.join([*zone_exprs, literal(DEFAULT_ZONE)])}) AS zone"
    )


def league_tables(
    team_seasons_df: DataFrame,
    rules: Sequence[ZoneRule] = ZONE_RULES,
    is_stored: bool = False,
) -> DataFrame:
    """Add the position, league size and zone to each team season."""
    return assign_zones(rank_teams(team_seasons_df, is_stored=is_stored), rules)


def compute_standings(matches_df: DataFrame) -> DataFrame:
    """Build league tables of results, points and goals. Requires only the staged columns up to ``result_ft``."""
    return league_tables(aggregate_team_records(team_matches(matches_df)))
