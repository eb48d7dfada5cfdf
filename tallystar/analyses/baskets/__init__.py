"""Market basket analysis. Each product counts once per order, even if it appears on multiple order lines."""
