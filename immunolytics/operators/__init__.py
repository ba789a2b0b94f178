"""Reusable DataFrame operators that are more than one built-in call."""

from immunolytics.operators.asof import latest_before, latest_row_before, prior_totals
from immunolytics.operators.graph import connected_components, hops_from
from immunolytics.operators.latest import latest_per_key
from immunolytics.operators.ordinal import dense_positions
from immunolytics.operators.running import running_total
from immunolytics.operators.sampling import stratified_sample

__all__ = [
    "connected_components", "dense_positions", "hops_from", "latest_before", "latest_per_key",
    "latest_row_before",
    "prior_totals", "running_total", "stratified_sample",
]
