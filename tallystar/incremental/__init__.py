"""Incremental table updates from batches of the sales and customer feeds, avoiding full reloads.

Each job detects new records by comparing against the stored rows. Batches need no IDs and may overlap, arrive
out of order, or be replayed after an interruption.
"""
