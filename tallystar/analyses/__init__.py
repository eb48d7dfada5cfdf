"""Read-only analyses. Each takes a SparkSession and a source and returns a DataFrame.

A source is a ``Warehouse``, a ``Star`` of three DataFrames, or a directory of Parquet tables::

    from tallystar import analyses

    analyses.top_products(spark, warehouse, n=10).show()
"""

from tallystar.analyses.customers.identity import customer_identity_groups
from tallystar.analyses.customers.loyalty import (
    cohort_retention,
    repurchase_intervals,
    segment_migration,
)
from tallystar.analyses.customers.value import customer_pareto, customer_rfm_scores
from tallystar.analyses.estimates.sketches import (
    approx_distinct_rollup,
    approx_frequent_products,
    approx_order_value_quantiles,
    approx_product_reach,
)
from tallystar.analyses.exploration.audits import (
    keys_without_sales,
    revenue_reconciliation,
    star_integrity_audit,
)
from tallystar.analyses.exploration.contents import (
    customer_age_range,
    distinct_countries,
    order_date_range,
    product_hierarchy,
)
from tallystar.analyses.exploration.structure import column_profile
from tallystar.analyses.measures.breakdowns import (
    average_cost_by_category,
    country_sales_ignoring_case,
    customers_by_country,
    customers_by_gender,
    items_by_country,
    products_by_category,
    revenue_by_category,
    revenue_by_customer,
)
from tallystar.analyses.measures.headline import (
    average_price,
    customer_count,
    headline_measures,
    kpi_summary,
    order_count,
    order_line_count,
    ordering_customer_count,
    product_count,
    total_quantity,
    total_sales,
)
from tallystar.analyses.measures.rankings import (
    bottom_products,
    dense_ranked_products,
    fewest_order_customers,
    product_rankings,
    ranked_products,
    row_numbered_products,
    top_customers,
    top_products,
    top_products_by_country_year,
)
from tallystar.analyses.reports.drilldown import hierarchy_rollup
from tallystar.analyses.reports.entities import customer_report, product_report
from tallystar.analyses.reports.margins import category_margin
from tallystar.analyses.reports.segments import (
    customer_segments,
    product_cost_segments,
    sales_by_age_group,
    segment_sales_matrix,
)
from tallystar.analyses.reports.shares import (
    category_share,
    customer_share,
    product_abc_classes,
    product_share,
)
from tallystar.analyses.trends.bridges import (
    customer_revenue_bridge,
    price_volume_bridge,
)
from tallystar.analyses.trends.comparisons import (
    country_year_over_year,
    customer_year_over_year,
    product_month_over_month,
    product_year_over_year,
)
from tallystar.analyses.trends.cumulative import (
    cumulative_sales,
    cumulative_sales_monthly,
    moving_average_price,
    year_to_date_sales,
)
from tallystar.analyses.trends.daily import (
    daily_sales_anomalies,
    rolling_active_customers,
)
from tallystar.analyses.trends.fulfilment import order_backlog, shipping_delays
from tallystar.analyses.trends.launches import product_launch_curve
from tallystar.analyses.trends.seasons import seasonally_adjusted_sales
from tallystar.analyses.trends.series import (
    sales_by_date_part,
    sales_by_month,
    sales_by_month_label,
    sales_by_year_month,
)

__all__ = [
    "approx_distinct_rollup",
    "approx_frequent_products",
    "approx_order_value_quantiles",
    "approx_product_reach",
    "average_cost_by_category",
    "average_price",
    "bottom_products",
    "category_margin",
    "category_share",
    "cohort_retention",
    "column_profile",
    "country_sales_ignoring_case",
    "country_year_over_year",
    "cumulative_sales",
    "cumulative_sales_monthly",
    "customer_age_range",
    "customer_count",
    "customer_identity_groups",
    "customer_pareto",
    "customer_report",
    "customer_revenue_bridge",
    "customer_rfm_scores",
    "customer_segments",
    "customer_share",
    "customer_year_over_year",
    "customers_by_country",
    "customers_by_gender",
    "daily_sales_anomalies",
    "dense_ranked_products",
    "distinct_countries",
    "fewest_order_customers",
    "headline_measures",
    "hierarchy_rollup",
    "items_by_country",
    "keys_without_sales",
    "kpi_summary",
    "moving_average_price",
    "order_backlog",
    "order_count",
    "order_date_range",
    "order_line_count",
    "ordering_customer_count",
    "price_volume_bridge",
    "product_abc_classes",
    "product_cost_segments",
    "product_count",
    "product_hierarchy",
    "product_launch_curve",
    "product_month_over_month",
    "product_rankings",
    "product_report",
    "product_share",
    "product_year_over_year",
    "products_by_category",
    "ranked_products",
    "repurchase_intervals",
    "revenue_by_category",
    "revenue_by_customer",
    "revenue_reconciliation",
    "rolling_active_customers",
    "row_numbered_products",
    "sales_by_age_group",
    "sales_by_date_part",
    "sales_by_month",
    "sales_by_month_label",
    "sales_by_year_month",
    "seasonally_adjusted_sales",
    "segment_migration",
    "segment_sales_matrix",
    "shipping_delays",
    "star_integrity_audit",
    "top_customers",
    "top_products",
    "top_products_by_country_year",
    "total_quantity",
    "total_sales",
    "year_to_date_sales",
]
