"""Risk signals that compare a payment with the customer's recent spending."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column

from larder.functions.numbers import clip_lower, flag

# Lower bounds on the denominators prevent extreme scores when spend variance or average spend is tiny.
MIN_DEVIATION = 1.0
MIN_AVERAGE = 0.01
HIGH_VALUE_DEVIATIONS = 2


def risk_signals(inputs: Mapping[str, Column]) -> dict[str, Column]:
    """Compute two risk scores and two 0/1 flags. A missing input yields a null score and a flag of 0."""
    amount = inputs["transaction_amount"]
    avg_amount = inputs["avg_transaction_amount_30d"]
    stddev = clip_lower(inputs["std_transaction_amount_30d"], MIN_DEVIATION)
    return {
        "transaction_amount_zscore": (amount - avg_amount) / stddev,
        "is_high_value_transaction": flag(
            amount > avg_amount + HIGH_VALUE_DEVIATIONS * stddev
        ),
        "amount_to_avg_ratio": amount / clip_lower(avg_amount, MIN_AVERAGE),
        "is_above_spend_pattern": flag(amount > inputs["max_transaction_amount_30d"]),
    }
