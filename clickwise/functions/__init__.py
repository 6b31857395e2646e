"""Column expressions shared by every analysis."""

from clickwise.functions.behavior import (
    BEHAVIORS,
    behavior_of,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from clickwise.functions.text import (
    canonical_id,
    is_canonical_id,
    split_ids,
    strict_bigint,
    strip_space,
)

__all__ = [
    "BEHAVIORS",
    "behavior_of",
    "is_click",
    "is_order",
    "is_payment",
    "is_search",
    "canonical_id",
    "is_canonical_id",
    "split_ids",
    "strict_bigint",
    "strip_space",
]
