"""Column-level helpers shared by the operators."""

from churnwise.functions.columns import (
    clean_label, is_finite, is_missing_number, nan_to_null, unit_hash,
)
