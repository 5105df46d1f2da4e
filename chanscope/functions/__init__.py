"""Column expressions shared by the operators; all are built-in Spark expressions."""

from chanscope.functions.counters import (
    counter_form,
    digits_count,
    in_thousands,
    resolve_long_branch,
    resolve_whole_branch,
    to_count,
)
from chanscope.functions.dates import (
    month_key,
    month_label,
    months_before,
    snapshot_date,
    utc_date,
)

__all__ = [
    "counter_form", "digits_count", "in_thousands", "resolve_long_branch", "resolve_whole_branch", "to_count",
    "month_key", "month_label", "months_before", "snapshot_date", "utc_date",
    
]
