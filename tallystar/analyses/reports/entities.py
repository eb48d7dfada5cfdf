"""Customer and product reports: one row of measures and segments for each customer or product with sales.

Both cover dated sales only and group all orphan sales into one row with a null key. They are written in Spark
SQL because the same queries define the catalog views that analysts use.

Each report has three steps. First, fact keys missing from the dimension are mapped to null, because orphans must
be grouped together before any distinct count. Next, the fact rows are aggregated by key. Finally, the aggregates
are joined to the dimension attributes. This keeps names out of the fact table shuffle, and a duplicate dimension
key multiplies the totals instead of fanning out the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.arithmetic import round_half_away_sql
from tallystar.functions.dates import as_of_sql, month_diff_sql, year_diff_sql
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.functions.text import comparison_keys_sql
from tallystar.operators.joins import Salting, plan_aggregation_salting
from tallystar.schema import PRODUCT_PATH
from tallystar.sources.star import Source, StarTables, filter_dated, open_star

_SALES_PER_ORDER_SQL = "IF(total_orders = 0, 0, total_sales div total_orders)"
_SALES_PER_MONTH_SQL = "total_sales div greatest(lifespan, 1)"
_NAME_SQL = "concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))"


def customer_report(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Return the age group, segment, recency, totals, lifespan and average spend of each customer with sales.

    Age and recency are relative to ``as_of``, which defaults to today. Recency and lifespan are in months.
    """
    star = open_star(spark, source)
    query = customer_report_sql(customer_salting(star), as_of, rules)
    return spark.sql(query, sales=star.sales, customers=star.customers)


def product_report(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Return each sold product's segment, recency, lifespan, totals, customers, selling price and average revenues.

    Recency is relative to ``as_of``, which defaults to today. ``avg_selling_price`` averages the unit price
    actually paid on each order line, so it reflects discounts that the ``price`` column does not.
    """
    star = open_star(spark, source)
    query = product_report_sql(product_salting(star), as_of, rules)
    return spark.sql(query, sales=star.sales, products=star.products)


def customer_salting(star: StarTables) -> Salting:
    """Plan salting for skewed customer keys in the customer report."""
    return plan_aggregation_salting(
        filter_dated(star.sales),
        star.customers.select("customer_key"),
        ["bigint(customer_key)"],
    )


def product_salting(star: StarTables) -> Salting:
    """Plan salting for skewed product keys in the product report."""
    return plan_aggregation_salting(
        filter_dated(star.sales),
        star.products.select("product_key"),
        ["bigint(product_key)"],
    )


def _order_lines_sql(dimension: str, key: str, salting: Salting) -> str:
    """Build SQL for dated order lines with ``listed_key``: the join key if it exists in the dimension, else null."""
    hash_exprs = [f"bigint({key})"]
    return f"""
        SELECT line.*, listed.listed_key
        FROM (
            SELECT {salting.hint_sql(key, "salt")} *, {salting.row_salt_sql(hash_exprs)} AS salt
            FROM {{sales}} WHERE order_date IS NOT NULL
        ) AS line
        LEFT JOIN (
            SELECT {key} AS listed_key, {salting.lookup_salts_sql(hash_exprs)} AS salt
            FROM (SELECT DISTINCT {key} FROM {dimension})
        ) AS listed ON listed.listed_key = line.{key} AND listed.salt = line.salt
    """


def _distinct_dimension_sql(
    dimension: str,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
    ignore_case: bool,
) -> str:
    """Build SQL that deduplicates a dimension on the given columns, with each group's row count in ``copies``."""
    text_exprs = (
        [f"min({column}) AS {column}" for column in text_columns]
        if ignore_case
        else text_columns
    )
    return f"""
        SELECT {", ".join([*numeric_columns, *text_exprs])}, count(*) AS copies
        FROM {dimension}
        GROUP BY {", ".join(numeric_columns)}, {comparison_keys_sql(*text_columns, ignore_case=ignore_case)}
    """


def customer_report_sql(
    salting: Salting, as_of: date | None, rules: SegmentRules, ignore_case: bool = False
) -> str:
    """Build the ``customer_report`` query, with ``{sales}`` and ``{customers}`` placeholders.

    With ``ignore_case``, strings that differ only in case or trailing spaces are grouped under their minimum value.
    """
    lines_sql = _order_lines_sql("{customers}", "customer_key", salting)
    as_of_expr = as_of_sql(as_of)
    age_expr = year_diff_sql("birthdate", as_of_expr)
    customers_sql = f"(SELECT customer_key, customer_number, {_NAME_SQL} AS customer_name, {age_expr} AS age FROM {{customers}})"
    dimension_sql = _distinct_dimension_sql(
        customers_sql,
        ["customer_key", "age"],
        ["customer_number", "customer_name"],
        ignore_case,
    )
    return f"""
        WITH activity AS (
            SELECT listed_key AS customer_key,
                   count(DISTINCT {comparison_keys_sql("order_number", ignore_case=ignore_case)}) AS total_orders,
                   count(DISTINCT product_key) AS total_products,
                   sum(sales_amount) AS line_sales,
                   sum(quantity) AS line_quantity,
                   min(order_date) AS first_order_date,
                   max(order_date) AS last_order_date
            FROM ({lines_sql})
            GROUP BY listed_key
        ),
        listing AS ({dimension_sql}),
        profile AS (
            SELECT *,
                   line_sales * coalesce(copies, 1) AS total_sales,
                   line_quantity * coalesce(copies, 1) AS total_quantity,
                   {month_diff_sql("first_order_date", "last_order_date")} AS lifespan
            FROM activity LEFT JOIN listing USING (customer_key)
        )
        SELECT customer_key,
               customer_number,
               coalesce(customer_name, ' ') AS customer_name,
               age,
               {rules.age_group_sql("age")} AS age_group,
               {rules.customer_segment_sql("lifespan", "total_sales")} AS customer_segment,
               last_order_date,
               {month_diff_sql("last_order_date", as_of_expr)} AS recency,
               total_orders,
               total_sales,
               total_quantity,
               total_products,
               lifespan,
               {_SALES_PER_ORDER_SQL} AS avg_order_value,
               {_SALES_PER_MONTH_SQL} AS avg_monthly_spend
        FROM profile
    """


def product_report_sql(
    salting: Salting, as_of: date | None, rules: SegmentRules, ignore_case: bool = False
) -> str:
    """Build the ``product_report`` query, with ``{sales}`` and ``{products}`` placeholders."""
    lines_sql = _order_lines_sql("{products}", "product_key", salting)
    as_of_expr = as_of_sql(as_of)
    dimension_sql = _distinct_dimension_sql(
        "{products}", ["product_key", "cost"], PRODUCT_PATH, ignore_case
    )
    return f"""
        WITH activity AS (
            SELECT listed_key AS product_key,
                   count(DISTINCT {comparison_keys_sql("order_number", ignore_case=ignore_case)}) AS total_orders,
                   count(DISTINCT customer_key) AS total_customers,
                   sum(sales_amount) AS line_sales,
                   sum(quantity) AS line_quantity,
                   avg(try_divide(sales_amount, quantity)) AS paid_per_unit,
                   min(order_date) AS first_sale_date,
                   max(order_date) AS last_sale_date
            FROM ({lines_sql})
            GROUP BY listed_key
        ),
        listing AS ({dimension_sql}),
        profile AS (
            SELECT *,
                   line_sales * coalesce(copies, 1) AS total_sales,
                   line_quantity * coalesce(copies, 1) AS total_quantity,
                   {month_diff_sql("first_sale_date", "last_sale_date")} AS lifespan
            FROM activity LEFT JOIN listing USING (product_key)
        )
        SELECT product_key,
               product_name,
               category,
               subcategory,
               cost,
               last_sale_date,
               {month_diff_sql("last_sale_date", as_of_expr)} AS recency_in_months,
               {rules.product_segment_sql("total_sales")} AS product_segment,
               lifespan,
               total_orders,
               total_sales,
               total_quantity,
               total_customers,
               {round_half_away_sql("paid_per_unit", 1)} AS avg_selling_price,
               {_SALES_PER_ORDER_SQL} AS avg_order_revenue,
               {_SALES_PER_MONTH_SQL} AS avg_monthly_revenue
        FROM profile
    """
