"""Streaming jobs that monitor load volume, load sessions and conflicting scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.calendar import feed_type, parse_match_date
from touchline.functions.matches import HAS_BAD_DATE, HAS_BAD_RESULT, IS_PLAYED
from touchline.functions.sql import exprs
from touchline.operators.groups import window, with_group_aggregates
from touchline.operators.staging import played_rows
from touchline.plans import tables
from touchline.plans.patch import Patch, upsert
from touchline.runtime import checkpoint, get_max_group_rows
from touchline.sources.warehouse import Warehouse
from touchline.streaming.batches import start_foreach_batch_query

SESSION_GAP_MINUTES = 30


def start_load_monitor(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of landed and invalid rows per feed and hour of load time. State grows by two rows per hour."""
    hourly_df = rows.groupBy(
        F.window("loaded_at", "1 hour"), *exprs(f"{feed_type('season_code')} AS feed")
    ).agg(
        *exprs(
            "count(*) AS landed_rows",
            f"count_if(NOT {IS_PLAYED}) AS unplayed_rows",
            f"count_if({IS_PLAYED} AND {HAS_BAD_DATE}) AS bad_dates",
            f"count_if({IS_PLAYED} AND {HAS_BAD_RESULT}) AS bad_results",
        )
    )

    def upsert_counts(updates_df: DataFrame, _: str) -> None:
        upsert(
            warehouse,
            tables.HOURLY_LOADS,
            checkpoint(updates_df),
            ["window_start", "feed"],
        )

    counts_df = hourly_df.selectExpr(
        "window.start AS window_start", "* EXCEPT (window)"
    )
    return start_foreach_batch_query(
        counts_df, warehouse, "load_monitor", upsert_counts, every, output_mode="update"
    )


def start_load_sessions(
    rows: DataFrame,
    warehouse: Warehouse,
    gap_minutes: int = SESSION_GAP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each league's loads, starting a new session after a gap of more than ``gap_minutes``.

    Each batch is pre-aggregated by league and tumbling window of ``gap_minutes``, which cannot span two sessions.
    The windows are then merged with their leagues' stored sessions, so a late row can bridge two sessions and even
    the busiest league has only one row per window. The stored sessions are the only state.
    """
    tumbling_window = F.window("loaded_at", f"{gap_minutes} minutes")
    agg_exprs = exprs(
        "min(loaded_at) AS first_loaded_at",
        "max(loaded_at) AS last_loaded_at",
        "count(*) AS landed_rows",
        f"count_if({IS_PLAYED}) AS played_rows",
    )

    def update_sessions(batch_df: DataFrame, load_id: str) -> None:
        windows_df = (
            batch_df.groupBy("league_code", tumbling_window)
            .agg(*agg_exprs)
            .drop("window")
        )
        if not warehouse.exists(tables.LOAD_SESSIONS):
            warehouse.replace_partitions(
                tables.LOAD_SESSIONS,
                _merge_sessions(windows_df, gap_minutes),
                load_id=load_id,
            )
            return
        windows_df = checkpoint(windows_df)
        patch = Patch(warehouse, tables.LOAD_SESSIONS, windows_df, ["league_code"])
        patch.apply(
            _merge_sessions(windows_df.unionByName(patch.stored_rows()), gap_minutes),
            load_id,
        )

    loads_df = rows.select("league_code", "loaded_at", "hometeam", "awayteam", "fthg")
    return start_foreach_batch_query(
        loads_df, warehouse, "load_sessions", update_sessions, every
    )


def start_score_conflicts(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one alert per pair of conflicting scores for a match, as soon as the second score arrives.

    Reports are deduplicated first, and only scores that are new for a match are compared with the others, so
    duplicate reports never add a pair. Previously seen scores are kept in a table. Each batch reads the partitions
    containing its matches and rewrites those that gain a score.
    """

    def record_conflicts(batch_df: DataFrame, load_id: str) -> None:
        scores_df = checkpoint(batch_df.distinct().selectExpr("*", "true AS is_new"))
        if warehouse.exists(tables.REPORTED_SCORES):
            existing_df = Patch(
                warehouse, tables.REPORTED_SCORES, scores_df, ["match_id"]
            ).stored_rows()
            combined_df = scores_df.unionByName(
                existing_df.selectExpr("*", "false AS is_new")
            )
            scores_df = checkpoint(
                combined_df.groupBy(*batch_df.columns).agg(
                    *exprs("bool_and(is_new) AS is_new")
                )
            )
        warehouse.append(
            tables.SCORE_CONFLICTS, _find_new_conflicts(scores_df), load_id
        )
        upsert(
            warehouse,
            tables.REPORTED_SCORES,
            scores_df.filter("is_new").drop("is_new"),
            ["match_id", "fthg", "ftag"],
        )

    reports_df = played_rows(rows).filter("ftag IS NOT NULL")
    reports_df = reports_df.selectExpr(
        "match_id",
        "league_code",
        f"{parse_match_date('date')} AS match_date",
        "fthg",
        "ftag",
    )
    return start_foreach_batch_query(
        reports_df, warehouse, "score_conflicts", record_conflicts, every
    )


def _merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each league's sessions that overlap or are at most ``gap_minutes`` apart."""
    window_spec = window(["league_code"], ["first_loaded_at"])
    max_prior_end = f"max(last_loaded_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = sessions_df.selectExpr(
        "*",
        f"if(first_loaded_at <= {max_prior_end} + INTERVAL {gap_minutes} MINUTES, 0, 1) AS starts",
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"sum(starts) OVER ({window_spec}) AS session_no"
    )
    agg_exprs = exprs(
        "min(first_loaded_at) AS first_loaded_at",
        "max(last_loaded_at) AS last_loaded_at",
        "sum(landed_rows) AS landed_rows",
        "sum(played_rows) AS played_rows",
    )
    return (
        numbered_df.groupBy("league_code", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )


def _find_new_conflicts(scores_df: DataFrame) -> DataFrame:
    """Pair each new score with the other scores reported for the same match.

    To limit skew, the join key is salted with enough values per match to keep the pairs for each salt within the
    per-task row limit.
    """
    match_scores_df = scores_df.selectExpr(
        "match_id", "struct(fthg, ftag) AS score", "is_new"
    )
    salt_count_sql = f"ceil(count_if(is_new) * count(*) / {get_max_group_rows(scores_df.sparkSession)}) AS slices"
    conflicts_df = with_group_aggregates(
        match_scores_df,
        ["match_id"],
        salt_count_sql,
        "count(*) AS n",
        having="n > 1 AND slices > 0",
    )
    salted_new_df = conflicts_df.filter("is_new").selectExpr(
        "match_id", "pmod(xxhash64(score), slices) AS slice", "score AS new"
    )
    replicated_df = conflicts_df.selectExpr(
        "match_id", "explode(sequence(0, slices - 1)) AS slice", "score", "is_new"
    )
    pairs_df = salted_new_df.join(
        replicated_df.hint("merge"), ["match_id", "slice"]
    ).filter("NOT is_new OR score < new")
    return pairs_df.selectExpr(
        "match_id",
        *(
            f"{sql_func}(score, new).{goals_col} AS {side}_goals_{n}"
            for n, sql_func in ((1, "least"), (2, "greatest"))
            for side, goals_col in (("home", "fthg"), ("away", "ftag"))
        ),
    )
