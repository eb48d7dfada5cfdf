"""Column expressions for the arithmetic, date, text and segmentation rules shared by all analyses.

Rules used by both report views and DataFrame jobs are also available as SQL strings (``*_sql``), because a
catalog view can only be defined in SQL. The Column version is built from that SQL, so each rule is defined once.
"""
