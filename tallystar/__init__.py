"""Loading, analysis and reporting of a sales star schema on Apache Spark."""

from tallystar.functions.segments import SegmentRules
from tallystar.session import build_session
from tallystar.sources.results import Results
from tallystar.sources.star import (
    CatalogStar,
    Star,
    ignoring_case,
    open_star,
    ordered_between,
)
from tallystar.sources.warehouse import Warehouse

__all__ = [
    "CatalogStar",
    "Results",
    "SegmentRules",
    "Star",
    "Warehouse",
    "build_session",
    "ignoring_case",
    "open_star",
    "ordered_between",
]
