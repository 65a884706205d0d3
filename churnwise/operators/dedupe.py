"""Reduce redelivered or re-exported rows to one survivor per key.

The survivor is chosen with ``min_by``/``max_by`` over the whole row inside one grouped
aggregate. Unlike a ``row_number`` window this is combined map-side, so a key that holds many
copies is already collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
                     latest: bool = False) -> DataFrame:
    """One row per key: the earliest (or, with ``latest``, the latest) by ``order_by``.

    Ties on ``order_by`` must be exact copies for the result to be deterministic; the input
    tables promise that for their (key, arrival time) pairs.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    row = F.struct(*[F.col(c) for c in df.columns])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def dedupe_events(events: DataFrame) -> DataFrame:
    """Usage events: one row per event_id, the earliest-ingested copy."""
    return keep_one_per_key(events, ["event_id"], "ingested_at")


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """Payments: one row per transaction_id, the earliest-ingested copy."""
    return keep_one_per_key(payments, ["transaction_id"], "ingested_at")


def current_subscribers(subscribers: DataFrame) -> DataFrame:
    """Subscriber master: one row per customer_id, the latest exported version."""
    return keep_one_per_key(subscribers, ["customer_id"], "updated_at", latest=True)


def latest_assignments(assignments: DataFrame) -> DataFrame:
    """Experiment log: one row per (experiment_id, customer_id), the latest logged."""
    return keep_one_per_key(assignments, ["experiment_id", "customer_id"], "logged_at",
                            latest=True)
