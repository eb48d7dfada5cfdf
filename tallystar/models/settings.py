"""Defaults shared by all models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed for reproducibility.
SEED = 7


def resolve_prediction_year(sales: DataFrame, year: int | None) -> int:
    """Return ``year``, defaulting to the year of the latest sale, which then serves as the holdout period."""
    return (
        year or sales.agg(F.year(F.max("order_date"))).first()[0] or date.today().year
    )
