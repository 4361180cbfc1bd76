"""Decimal betting odds."""

from touchline.functions.numbers import INFINITY


def are_valid_odds(*odds: str) -> str:
    """Whether all the odds could be offered: finite and above 1. NaN sorts above infinity, so it fails."""
    return (
        "("
        + " AND ".join(f"{price} > 1 AND {price} < {INFINITY}" for price in odds)
        + ")"
    )


def booksum(*odds: str) -> str:
    """The sum of the odds' reciprocals; 1.05 over all outcomes is a margin of 5%."""
    return "(" + " + ".join(f"try_divide(1D, {price})" for price in odds) + ")"


def implied_probability(price: str, market: tuple[str, ...]) -> str:
    """The chance that ``price`` stands for, once the margin over all odds of its ``market`` is taken out."""
    return f"try_divide({booksum(price)}, {booksum(*market)})"
