"""Streaming jobs that maintain tables from the live order feed or a directory of incoming export files.

Order lines can arrive months late and must not be dropped, so no job sets a watermark. All message IDs stay
in the state store, which uses RocksDB to keep them on disk rather than in memory. Results are updated in place
when late data arrives.
"""
