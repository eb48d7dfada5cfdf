"""Customer value, loyalty and identity resolution.

Unless a job states otherwise, a customer is any non-null customer key in the sales fact table, even if it is missing
from the customer dimension.
"""
