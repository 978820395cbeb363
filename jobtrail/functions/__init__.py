"""Column expressions shared by the operators. All are built-in Spark functions,
so they run inside whole-stage code generation with no Python in the task."""

from jobtrail.functions.text import BLANK_CLASS, is_blank, strip_blank
from jobtrail.functions.lines import split_lines
from jobtrail.functions.masking import (
    BRACKET_MASK,
    PREFIX_MASK,
    mask_line,
    mask_lines,
    mask_rule,
)
from jobtrail.functions.status import (
    FINAL_STATES,
    STATE_NAMES,
    is_final_state,
    state_code,
    state_name,
)
from jobtrail.functions.paths import run_id_from_path

__all__ = [
    "BLANK_CLASS",
    "is_blank",
    "strip_blank",
    "split_lines",
    "BRACKET_MASK",
    "PREFIX_MASK",
    "mask_line",
    "mask_lines",
    "mask_rule",
    "FINAL_STATES",
    "STATE_NAMES",
    "is_final_state",
    "state_code",
    "state_name",
    "run_id_from_path",
]
