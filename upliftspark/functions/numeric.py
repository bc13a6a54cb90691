"""SQL expressions for flags, safe division and probabilities."""

from __future__ import annotations


def flag(condition: str) -> str:
    """Convert ``condition`` to 1 if true, or 0 if false or null."""
    return f"IF({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sum_where(value: str, condition: str = "TRUE") -> str:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return f"coalesce(sum(IF({condition}, {value}, 0)), 0)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def log_loss(log_odds: str, label: str) -> str:
    """Compute the negative log-likelihood of ``label``. Numerically stable for any log-odds."""
    return (
        f"(greatest({log_odds} * (1 - 2 * {label}), 0D) + log1p(exp(-abs({log_odds}))))"
    )
