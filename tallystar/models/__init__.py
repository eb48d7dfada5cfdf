"""Segmentation, prediction and recommendation models trained on sales data.

The predictive jobs take a ``year``. They train only on sales before that year and report its actuals alongside
the predictions. Pass a past year to backtest a model, or the upcoming year to forecast. The default is the year
of the latest sale.
"""

from tallystar.models.clusters import customer_clusters
from tallystar.models.customers import customer_spend_forecast, repeat_purchase_model
from tallystar.models.forecast import category_sales_forecast
from tallystar.models.recommendations import product_recommendations

__all__ = [
    "category_sales_forecast",
    "customer_clusters",
    "customer_spend_forecast",
    "product_recommendations",
    "repeat_purchase_model",
]
