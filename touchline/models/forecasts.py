"""Shared forecasting helpers: the time-based train/test split and test set evaluation."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from touchline.runtime import checkpoint

log = logging.getLogger(__name__)

CUTOFF_DATE = date(2024, 7, 1)


@dataclass(frozen=True)
class Forecast:
    """Predictions for rows on or after the cutoff date, with their mean error and that of a constant baseline.

    Both errors are None if no predicted row has a known outcome.
    """

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def split_train_test(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``cutoff_date`` and test rows on or after it. Undated rows are dropped."""
    dated = checkpoint(df.filter("match_date IS NOT NULL"))
    is_train = f"match_date < DATE '{cutoff_date}'"
    return dated.filter(is_train), dated.filter(f"NOT {is_train}")


def evaluate_forecast(
    metric_name: str,
    predictions: DataFrame,
    loss: str,
    baseline_loss: str,
    shown: list[str],
) -> Forecast:
    """Log the mean ``loss`` and ``baseline_loss``, and return them with the ``shown`` output columns.

    Both loss expressions must be null for rows whose outcome is unknown.
    """
    predictions = checkpoint(
        predictions.selectExpr(
            *shown, f"{loss} AS loss", f"{baseline_loss} AS baseline_loss"
        )
    )
    row_count, error, baseline_error = predictions.selectExpr(
        "count(loss)", "avg(loss)", "avg(baseline_loss)"
    ).first()
    log.info(
        "%s on %d later rows: %s, against %s for the baseline.",
        metric_name,
        row_count,
        error,
        baseline_error,
    )
    return Forecast(predictions.drop("loss", "baseline_loss"), error, baseline_error)
