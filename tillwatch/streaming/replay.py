"""Replay a stored table into a service, for backfills or testing against recorded traffic."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.topics import Topic

ARRIVAL_CLOCK = "unix_micros(arrived_at)"


def replay(
    df: DataFrame, topic: Topic, n_batches: int, order_expr: str = ARRIVAL_CLOCK
) -> Iterator[int]:
    """Publish all rows as consecutive batches of roughly equal size, yielding each batch ID so a consumer can run.

    ``order_expr`` is an integer SQL expression that defines the arrival order.
    """
    percentiles = [batch_id / n_batches for batch_id in range(n_batches)]
    (boundaries,) = df.agg(F.percentile_approx(F.expr(order_expr), percentiles)).first()
    batch_id_col = sum(
        (
            (F.expr(order_expr) > boundary).cast("int")
            for boundary in (boundaries or [])[1:]
        ),
        F.lit(0),
    )
    for batch_id in range(n_batches):
        topic.publish(df.filter(batch_id_col == batch_id), batch_id)
        yield batch_id
