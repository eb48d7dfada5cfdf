"""Sales trends over time. Rows with a null order date are excluded, and periods without sales are omitted."""
