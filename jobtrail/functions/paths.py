"""Run ids carried in landed file paths (``.../run_id=<digits>/<file>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_SEGMENT = r"(?:^|/)run_id=([0-9]+)(?:/|$)"


def run_id_from_path(path: Column) -> Column:
    """The integer of the path's ``run_id=`` segment; null when it has none."""
    digits = F.regexp_extract(path, _RUN_SEGMENT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
