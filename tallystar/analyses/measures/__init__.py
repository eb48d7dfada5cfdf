"""KPIs, breakdowns by dimension and rankings. All include undated and duplicate order lines."""
