"""Approximate quantiles and distinct counts using sketches that can be merged across partitions and loads."""

from pyspark.sql import DataFrame

from touchline.functions.odds import are_valid_odds
from touchline.functions.sql import exprs, sql_literals
from touchline.operators.groups import rollup_with_levels
from touchline.operators.staging import played_rows
from touchline.schemas import ODDS_COLUMNS

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^14 buckets: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_BITS = 14

_DISTINCT_COUNT_COLUMNS = ("matches", "teams", "referees")


def compute_odds_quantiles(rows: DataFrame) -> DataFrame:
    """Compute the count and approximate ``QUANTILES`` of valid odds in landing rows, per season and odds column."""

    def distribution_expr(column: str) -> str:
        quantiles = f"percentile_approx({column}, array({sql_literals(QUANTILES.values())}), {QUANTILE_ACCURACY})"
        return f"struct(count({column}) AS value_count, {quantiles} AS at) AS {column}"

    valid_odds = (
        f"if({are_valid_odds(column)}, {column}, NULL) AS {column}"
        for column in ODDS_COLUMNS
    )
    per_season = (
        rows.selectExpr("season_code", *valid_odds)
        .groupBy("season_code")
        .agg(*exprs(*map(distribution_expr, ODDS_COLUMNS)))
    )
    per_column = per_season.unpivot("season_code", None, "column_name", "spread")
    return per_column.filter("spread.value_count > 0").selectExpr(
        "season_code",
        "column_name",
        "spread.value_count",
        *(f"spread.at[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def landing_sketches(landing: DataFrame) -> DataFrame:
    """Count played rows per season and build HyperLogLog sketches of their matches, teams and referees."""

    def sketch_expr(value_expr: str) -> str:
        return f"hll_sketch_agg({value_expr}, {SKETCH_BITS})"

    # Sketches ignore empty strings. That suits referees, but an empty team name must count, so team names are hashed.
    home_sketch, away_sketch = (
        sketch_expr(f"xxhash64(trim({team_col}))")
        for team_col in ("hometeam", "awayteam")
    )
    measures = exprs(
        "count(*) AS played_rows",
        f"{sketch_expr('match_id')} AS matches",
        f"hll_union({home_sketch}, {away_sketch}) AS teams",
        f"{sketch_expr('trim(referee)')} AS referees",
    )
    return played_rows(landing).groupBy("season_code").agg(*measures)


def merge_sketches(existing_sketches: DataFrame, new_sketches: DataFrame) -> DataFrame:
    """Merge two sets of per-season row counts and sketches without rescanning the source rows."""
    measures = exprs(
        "sum(played_rows) AS played_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in _DISTINCT_COUNT_COLUMNS),
    )
    return (
        existing_sketches.unionByName(new_sketches)
        .groupBy("season_code")
        .agg(*measures)
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct matches, teams and referees per season and overall."""
    measures = (
        "coalesce(sum(played_rows), 0) AS played_rows",
        *(
            f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}"
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return rollup_with_levels(sketches, {"season_code": "season"}, measures)
