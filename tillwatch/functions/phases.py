"""Traffic phases and the cyclic schedule that assigns them to replayed events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered by phase code, which is also their order within a cycle.
PHASES = ("normal", "drift", "attack")


class PhaseCycle(NamedTuple):
    """Start offsets of the drift and attack phases, and the cycle length, all measured in events."""

    drift_from: int = 100_000
    attack_from: int = 200_000
    length: int = 250_000


FULL_CYCLE = PhaseCycle()
SHORT_CYCLE = PhaseCycle(1_000, 2_000, 2_500)


def scheduled_phase(event_index: Column, cycle: PhaseCycle) -> Column:
    """Return the scheduled phase for a zero-based event index."""
    offset = event_index % cycle.length
    code = (offset >= cycle.drift_from).cast("int") + (
        offset >= cycle.attack_from
    ).cast("int")
    return F.get(F.lit(list(PHASES)), code)


def phase_code() -> Column:
    """Encode ``phase`` as 0, 1 or 2, or null if it does not exactly match a known phase."""
    return F.nullif(
        F.array_position(F.lit(list(PHASES)), F.col("phase")) - 1, F.lit(-1)
    ).cast("int")


def phase_or_unknown() -> Column:
    """Return ``phase`` as a grouping key, replacing null with ``unknown``."""
    return F.expr("coalesce(phase, 'unknown') AS phase")
