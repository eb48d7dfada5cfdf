"""Feature engineering helpers for Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def clipped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, clipping negative inputs to 0. The log keeps large accounts from dominating a fit."""
    return F.log1p(F.greatest(value, F.lit(0)))


def assemble_features(columns: Sequence[Column]) -> Column:
    """Assemble ``columns`` into a ``features`` vector. Size metadata saves estimators a job to infer its length."""
    return array_to_vector(F.array(*columns)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(columns)}}
    )
