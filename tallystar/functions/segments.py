"""Segmentation rules for customers and products.

Values are assigned to the first matching bucket. Nulls match no condition and fall through to the last bucket:
a product without a cost is ``Above 1000`` and a customer without a birthdate is ``50 and above``. Set
``unknown_label`` to put nulls in a separate bucket.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.text import quote_sql_literal


@dataclass(frozen=True)
class SegmentRules:
    """Business thresholds for segmentation. Pass a custom instance to any job that accepts ``rules``."""

    loyal_months: int = 12
    vip_spending: int = 5_000
    mid_range_sales: int = 10_000
    high_performer_sales: int = 50_000
    cost_edges: tuple[int, ...] = (100, 500, 1_000)
    age_edges: tuple[int, ...] = (20, 30, 40, 50)
    unknown_label: str | None = None

    def __post_init__(self) -> None:
        thresholds = (
            self.loyal_months,
            self.vip_spending,
            self.mid_range_sales,
            self.high_performer_sales,
        )
        if not all(
            isinstance(threshold, int)
            for threshold in (*thresholds, *self.cost_edges, *self.age_edges)
        ):
            raise ValueError("Thresholds and edges must be whole numbers.")
        for edges in (self.cost_edges, self.age_edges):
            if not edges or any(low >= high for low, high in pairwise(edges)):
                raise ValueError(f"Edges must rise from left to right, unlike {edges}.")

    @classmethod
    def from_json(cls, text: str) -> SegmentRules:
        """Build rules from the defaults and a JSON object of overrides, such as ``{"age_edges": [18, 65]}``."""
        overrides = dict(json.loads(text))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )

    def customer_segment_sql(self, lifespan: str, spending: str) -> str:
        """Return SQL that labels long-term customers ``VIP`` or ``Regular`` by spending, and all others ``New``."""
        is_loyal = f"{lifespan} >= {self.loyal_months}"
        buckets = [
            (f"{is_loyal} AND {spending} > {self.vip_spending}", "VIP"),
            (f"{is_loyal} AND {spending} <= {self.vip_spending}", "Regular"),
        ]
        return self._first_match([lifespan, spending], buckets, "New")

    def product_segment_sql(self, sales: str) -> str:
        """Products are ``High-Performer``, ``Mid-Range`` or ``Low-Performer`` by their total sales."""
        buckets = [
            (f"{sales} > {self.high_performer_sales}", "High-Performer"),
            (f"{sales} >= {self.mid_range_sales}", "Mid-Range"),
        ]
        return self._first_match([sales], buckets, "Low-Performer")

    def age_group_sql(self, age: str) -> str:
        """Return SQL that buckets ``age`` into ``Under 20``, ``20-29`` and so on. Lower bounds are inclusive."""
        edges = self.age_edges
        buckets = [(f"{age} < {edges[0]}", f"Under {edges[0]}")]
        buckets += [
            (f"{age} < {high}", f"{low}-{high - 1}") for low, high in pairwise(edges)
        ]
        return self._first_match([age], buckets, f"{edges[-1]} and above")

    def customer_segment(self, lifespan: str, spending: str) -> Column:
        return F.expr(self.customer_segment_sql(lifespan, spending))

    def product_segment(self, sales: str) -> Column:
        return F.expr(self.product_segment_sql(sales))

    def cost_range(self, cost: str) -> Column:
        """Bucket ``cost`` into ``Below 100``, ``100-500`` and so on. All upper bounds but the first are inclusive."""
        edges = self.cost_edges
        buckets = [(f"{cost} < {edges[0]}", f"Below {edges[0]}")]
        buckets += [
            (f"{cost} <= {high}", f"{low}-{high}") for low, high in pairwise(edges)
        ]
        return F.expr(self._first_match([cost], buckets, f"Above {edges[-1]}"))

    def _first_match(
        self, input_exprs: list[str], buckets: list[tuple[str, str]], default_label: str
    ) -> str:
        if self.unknown_label is not None:
            buckets = [
                (
                    " OR ".join(f"{expr} IS NULL" for expr in input_exprs),
                    self.unknown_label,
                ),
                *buckets,
            ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN {quote_sql_literal(label)}"
            for condition, label in buckets
        )
        return f"CASE {when_clauses} ELSE {quote_sql_literal(default_label)} END"


DEFAULT_SEGMENT_RULES = SegmentRules()
