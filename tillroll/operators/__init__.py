"""Reusable, skew-safe DataFrame operators."""

from tillroll.operators.dedupe import pick_per_key, row_struct
from tillroll.operators.ranking import dense_top_per_group, rank_within, top_rows

__all__ = ["dense_top_per_group", "pick_per_key", "rank_within", "row_struct", "top_rows"]
