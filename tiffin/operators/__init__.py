"""Reusable relational operators: skew-safe ranks, as-of picks, top-k, graphs."""

from tiffin.operators.graph import connected_components
from tiffin.operators.relational import (
    join_asof,
    join_theta,
    rank_within,
    ratio_truncated,
    rows_at_extreme,
    stacked,
    top_k,
    top_with_ties,
)

__all__ = ["connected_components", "join_asof", "join_theta", "rank_within", "ratio_truncated",
           "rows_at_extreme", "stacked", "top_k", "top_with_ties"]
