"""Monte Carlo simulation of league seasons from market odds.

Each simulated outcome is derived from a hash of the match and the simulation number. Any task can therefore compute
it, both teams see the same outcome, and the resulting probabilities are deterministic.

Typical seasons are simulated as matrices within a single task. Larger ones use one row per match and simulation,
which Spark aggregates and ranks without collecting the season in one place. Spark generates the random values for both.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.calendar import ALL_SEASONS
from touchline.functions.odds import are_valid_odds, booksum
from touchline.functions.sql import exprs, literal
from touchline.operators.groups import split_by_group_size, top_n_per_group
from touchline.operators.seasons import aggregate_team_records
from touchline.operators.sides import POINTS_FOR_DRAW, POINTS_FOR_WIN, team_matches
from touchline.operators.standings import ZONE_RULES, ZoneRule, assign_zones, rank_teams
from touchline.runtime import get_max_group_rows, materialize_to_parquet
from touchline.schemas import LEAGUE_SEASON, TEAM_SEASON

# At this sample size, the probability that an estimate is off by more than 0.05 is below one in a billion.
NUM_SIMULATIONS = 4000

_MARKET_ODDS_COLUMNS = ("odds_home_avg", "odds_draw_avg", "odds_away_avg")
_MAX_MATRIX_ROWS = 4000
_SIMULATION_BATCH_SIZE = 4000
_OUTCOME_ROWS_PER_TASK = 250_000
_RANDOM_VALUE_EXPR = "hash(seed, replay)"

# The random value expressions are unrolled because Spark interprets lambdas instead of compiling them. Must be even.
_RANDOM_VALUES_PER_ROW = 400

_LEAGUE_TABLE_KEY = (*LEAGUE_SEASON, "teams_in_league")
_POSITION_COUNTS_SCHEMA = "league_code string, season_code string, teams_in_league long, actual int, position int, replays long"


def simulate_seasons(
    matches: DataFrame,
    num_simulations: int = NUM_SIMULATIONS,
    rules: Sequence[ZoneRule] = ZONE_RULES,
) -> DataFrame:
    """Return each team's actual position and its probability of winning the title or finishing in each zone.

    Matches with valid market odds are simulated, and all others keep their actual points. Ties are broken by
    actual position. Leagues published as a single file for all seasons are excluded.
    """
    is_priced = f"home_team != away_team AND {are_valid_odds(*_MARKET_ODDS_COLUMNS)}"
    # A hash below the first threshold is a home win; otherwise, a hash below the second is a draw.
    thresholds = (
        f"if({is_priced}, int({booksum(*_MARKET_ODDS_COLUMNS[:n])} / {booksum(*_MARKET_ODDS_COLUMNS)} * {2**32 - 1} - {2**31}), NULL) AS {name}"
        for n, name in ((1, "home_limit"), (2, "draw_limit"))
    )
    season_matches = matches.filter(f"season_code != '{ALL_SEASONS}'").selectExpr(
        "*", *thresholds, "hash(match_id) AS seed"
    )
    sampling_columns = ("seed", "home_limit", "draw_limit")
    result_columns = (
        "venue",
        "result",
        "points",
        "goals_scored",
        "goals_conceded",
        "goal_difference",
    )
    team_matches_df = materialize_to_parquet(
        team_matches(season_matches, *sampling_columns).select(
            *TEAM_SEASON, *result_columns, *sampling_columns
        )
    )

    agg_exprs = (
        "count(home_limit) AS priced_matches",
        "sum(if(home_limit IS NULL, points, 0)) AS kept_points",
    )
    standings = materialize_to_parquet(
        rank_teams(
            aggregate_team_records(team_matches_df, TEAM_SEASON, *agg_exprs)
        ).withColumnRenamed("position", "actual")
    )
    top_n = max([1, *(rule.top for rule in rules)])
    bottom_n = max([0, *(rule.bottom for rule in rules)])
    position_counts = assign_zones(
        _simulate_position_counts(
            _build_outcome_points(team_matches_df, standings),
            num_simulations,
            top_n,
            bottom_n,
        ),
        rules,
    )

    zone_conditions = {
        zone.lower().replace(" ", "_"): f"zone = {literal(zone)}"
        for zone in (rule.zone for rule in rules)
    }
    outcomes = {"title": "position = 1"} | zone_conditions
    count_exprs = exprs(
        *(
            f"sum(if({condition}, replays, 0)) AS `{name}`"
            for name, condition in outcomes.items()
        )
    )
    outcome_counts = position_counts.groupBy(*LEAGUE_SEASON, "actual").agg(*count_exprs)
    probability_exprs = (
        f"coalesce(`{name}`, 0) / {num_simulations} AS `{name}_chance`"
        for name in outcomes
    )
    return standings.join(
        outcome_counts, [*LEAGUE_SEASON, "actual"], "left"
    ).selectExpr(
        *TEAM_SEASON, "actual AS position", "priced_matches", *probability_exprs
    )


def _build_outcome_points(
    team_matches_df: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return each team's points per match outcome, plus one row of fixed points for its unsimulated matches."""
    output_columns = (*_LEAGUE_TABLE_KEY, "actual", "seed", "home_limit", "draw_limit")
    priced_matches = team_matches_df.filter("home_limit IS NOT NULL").join(
        standings.hint("merge"), list(TEAM_SEASON)
    )
    outcome_points = priced_matches.selectExpr(
        *output_columns,
        f"if(venue = 'home', {POINTS_FOR_WIN}, 0) AS if_home",
        f"{POINTS_FOR_DRAW} AS if_draw",
        f"if(venue = 'away', {POINTS_FOR_WIN}, 0) AS if_away",
    )
    return materialize_to_parquet(
        outcome_points.union(
            standings.selectExpr(
                *_LEAGUE_TABLE_KEY, "actual", *["0"] * 3, *["kept_points"] * 3
            )
        )
    )


def _simulate_position_counts(
    outcome_points: DataFrame, num_simulations: int, top_n: int, bottom_n: int
) -> DataFrame:
    """Count how often each team, keyed by its ``actual`` position, finishes in each top and bottom position.

    The ``replays`` counts are partial: sum the rows for the same team and position to get the total.
    """

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for simulation_batch in _iter_simulation_batches(batches):
            season = pa.Table.from_struct_array(
                simulation_batch["stakes"].combine_chunks().flatten()
            )
            seeds = np.unique(season["seed"].to_numpy())
            random_values = (
                simulation_batch["lots"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .view(np.int32)
                .reshape(len(seeds), -1)
            )
            yield from _simulate_as_matrix(
                season,
                seeds,
                random_values[:, : simulation_batch["replays"][0].as_py()],
                top_n,
                bottom_n,
            ).to_batches()

    max_rows = min(_MAX_MATRIX_ROWS, get_max_group_rows(outcome_points.sparkSession))
    small_seasons, large_seasons = split_by_group_size(
        outcome_points, LEAGUE_SEASON, max_rows
    )
    position_counts = _build_simulation_batches(
        small_seasons, num_simulations
    ).mapInArrow(simulate_partition, _POSITION_COUNTS_SCHEMA)
    return (
        position_counts
        if large_seasons is None
        else position_counts.unionByName(
            _simulate_as_rows(large_seasons, num_simulations, top_n, bottom_n)
        )
    )


def _simulate_as_rows(
    outcome_points: DataFrame, num_simulations: int, top_n: int, bottom_n: int
) -> DataFrame:
    points_expr = """CASE WHEN lot < home_limit THEN if_home WHEN lot < draw_limit THEN if_draw ELSE if_away END"""
    # Set the partition count explicitly, as explode multiplies the rows. Range partitioning keeps a team's rows close.
    repartitioned = outcome_points.repartitionByRange(
        outcome_points.sparkSession.sparkContext.defaultParallelism,
        *_LEAGUE_TABLE_KEY,
        "actual",
        "seed",
    )
    simulated = repartitioned.selectExpr(
        "*",
        f"explode(sequence(0, {num_simulations - 1})) AS replay",
        f"{_RANDOM_VALUE_EXPR} AS lot",
    )
    totals = materialize_to_parquet(
        simulated.groupBy(*_LEAGUE_TABLE_KEY, "replay", "actual").agg(
            *exprs(f"sum({points_expr}) AS points")
        )
    )
    top_teams = top_n_per_group(
        totals,
        [*_LEAGUE_TABLE_KEY, "replay"],
        ["points DESC", "actual"],
        top_n,
        "place",
    )
    bottom_teams = top_n_per_group(
        totals,
        [*_LEAGUE_TABLE_KEY, "replay"],
        ["points", "actual DESC"],
        bottom_n,
        "place",
    )
    bottom_teams = bottom_teams.selectExpr(
        *_LEAGUE_TABLE_KEY, "actual", "int(teams_in_league + 1 - place) AS position"
    ).filter(f"position > {top_n}")
    positions = bottom_teams.union(
        top_teams.select(*_LEAGUE_TABLE_KEY, "actual", "place")
    )
    return positions.groupBy(*positions.columns).agg(*exprs("count(*) AS replays"))


def _build_simulation_batches(
    outcome_points: DataFrame, num_simulations: int
) -> DataFrame:
    """Build contiguous rows of random values for each season and simulation batch, ordered by seed and simulation.

    ``lots`` packs two 32-bit values into each long. The first row of a batch holds the batch size in ``replays``,
    and the first row of each seed holds that seed's outcome points in ``stakes``.
    """
    # Set the partition count explicitly, as each season explodes into many rows. The random values are never shuffled.
    num_partitions = max(
        outcome_points.sparkSession.sparkContext.defaultParallelism,
        outcome_points.count() // _OUTCOME_ROWS_PER_TASK,
    )
    repartitioned = outcome_points.repartition(num_partitions, *LEAGUE_SEASON)
    seeds = repartitioned.groupBy(*LEAGUE_SEASON, "seed").agg(
        *exprs("collect_list(struct(*)) AS stakes")
    )
    seasons = seeds.groupBy(*LEAGUE_SEASON).agg(
        *exprs("sort_array(collect_list(struct(seed, stakes))) AS seeds")
    )
    batches = seasons.selectExpr(
        "seeds",
        f"explode(sequence(0, {num_simulations - 1}, {_SIMULATION_BATCH_SIZE})) AS run",
    )
    batch_size_expr = f"least({_SIMULATION_BATCH_SIZE}, {num_simulations} - run)"
    chunks = batches.selectExpr(
        "run", "posexplode(seeds) AS (seed_no, drawn)"
    ).selectExpr(
        "run",
        "seed_no",
        "drawn.*",
        f"explode(sequence(run, run + {batch_size_expr} - 1, {_RANDOM_VALUES_PER_ROW})) AS start",
    )
    random_exprs = [
        f"bigint({_RANDOM_VALUE_EXPR.replace('replay', f'(start + {n})')})"
        for n in range(_RANDOM_VALUES_PER_ROW)
    ]
    packed_exprs = (
        f"({low} & {2**32 - 1}) | shiftleft({high}, 32)"
        for low, high in zip(random_exprs[::2], random_exprs[1::2], strict=True)
    )
    return chunks.selectExpr(
        f"if(start = run AND seed_no = 0, {batch_size_expr}, NULL) AS replays",
        # The lambda disables whole-stage codegen here, as the unrolled expressions would make a method too large to JIT.
        "filter(stakes, stake -> start = run) AS stakes",
        f"array({', '.join(packed_exprs)}) AS lots",
    )


def _iter_simulation_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per season and simulation batch, regardless of Arrow record batch boundaries."""
    buffer = []
    for batch in batches:
        offset = 0
        for start in np.flatnonzero(
            batch["replays"].is_valid().to_numpy(zero_copy_only=False)
        ):
            if buffer or start:
                yield pa.Table.from_batches([*buffer, batch[offset:start]])
            buffer, offset = [], start
        buffer.append(batch[offset:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _simulate_as_matrix(
    season: pa.Table,
    seeds: np.ndarray,
    random_values: np.ndarray,
    top_n: int,
    bottom_n: int,
) -> pa.Table:
    num_teams = season["teams_in_league"][0].as_py()
    team_indices = season["actual"].to_numpy() - 1
    if_home, if_draw, if_away = (
        season[name].to_numpy() for name in ("if_home", "if_draw", "if_away")
    )
    match_params = np.column_stack(
        [season[name].to_numpy() for name in ("seed", "home_limit", "draw_limit")]
    )
    match_params, match_indices = np.unique(match_params, axis=0, return_inverse=True)

    # Start from an away win in every match, then add the point deltas for each threshold the random value is below.
    point_deltas = np.zeros((2, len(match_params), num_teams), np.float32)
    np.add.at(point_deltas, (0, match_indices, team_indices), if_home - if_draw)
    np.add.at(point_deltas, (1, match_indices, team_indices), if_draw - if_away)
    base_points = np.bincount(team_indices, if_away)
    positions = np.flatnonzero(
        (np.arange(num_teams) < top_n) | (np.arange(num_teams) >= num_teams - bottom_n)
    )
    counts = np.zeros((num_teams, len(positions)), np.int64)
    random_values = random_values[np.searchsorted(seeds, match_params[:, 0])]
    points = base_points + sum(
        (random_values < match_params[:, 1 + n, None]).astype(np.float32).T
        @ point_deltas[n]
        for n in range(2)
    )
    rankings = np.argsort(-points, axis=1, kind="stable")
    np.add.at(counts, (rankings[:, positions], np.arange(len(positions))), 1)

    nonzero_teams, nonzero_positions = counts.nonzero()
    key_columns = {
        name: pa.repeat(season[name][0], len(nonzero_teams))
        for name in _LEAGUE_TABLE_KEY
    }
    position_columns = {
        "actual": np.int32(nonzero_teams + 1),
        "position": np.int32(positions[nonzero_positions] + 1),
    }
    return pa.table(
        key_columns
        | position_columns
        | {"replays": counts[nonzero_teams, nonzero_positions]}
    )
