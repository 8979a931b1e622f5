"""Reusable DataFrame operators the models are built from."""

from devpulse.operators.latest import latest_by_key, latest_issues, latest_pull_requests
from devpulse.operators.topk import preview, top_k_per_group

__all__ = [
    "latest_by_key",
    "latest_issues",
    "latest_pull_requests",
    "preview",
    "top_k_per_group",
]
