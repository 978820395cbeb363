"""Run states and the status codes stored in the ledger.

The stored status is the ordinal of the launcher's application state. Names
compare exactly: ``'Running'`` or ``'LOST '`` are not states and get no code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Application states in ordinal order; the position is the stored status code.
STATE_NAMES = (
    "UNKNOWN",
    "CONNECTED",
    "SUBMITTED",
    "RUNNING",
    "FINISHED",
    "FAILED",
    "KILLED",
    "LOST",
)
# States after which a run changes no more.
FINAL_STATES = ("FINISHED", "FAILED", "KILLED", "LOST")

RUNNING = STATE_NAMES.index("RUNNING")
FINISHED = STATE_NAMES.index("FINISHED")
FAILED = STATE_NAMES.index("FAILED")


def state_code(state: Column) -> Column:
    """Ordinal of an exact state name; null for null or any other text."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STATE_NAMES]), state)
    return F.when(pos > 0, (pos - 1).cast("int"))


def state_name(code: Column) -> Column:
    """State name of an ordinal; null outside 0-7."""
    names = F.array(*[F.lit(s) for s in STATE_NAMES])
    return F.when(
        (code >= 0) & (code < len(STATE_NAMES)), F.element_at(names, code.cast("int") + 1)
    )


def is_final_state(state: Column) -> Column:
    """True for exactly FINISHED, FAILED, KILLED and LOST; false also for null."""
    return F.coalesce(state.isin(*FINAL_STATES), F.lit(False))
