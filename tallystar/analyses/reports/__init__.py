"""Customer and product reports, plus related segment, share and drill-down tables."""
