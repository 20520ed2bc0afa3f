"""Reports on product performance, pricing and low-revenue products to review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    covar_pop,
    datediff,
    lag,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillbook.functions.money import percent, price_key, ratio, rounded_ratio, to_amount
from tillbook.operators.columns import exclude_labels
from tillbook.operators.metrics import (
    group_metrics,
    scalar_aggregate,
    period_growth,
    table_totals,
    top_k,
    top_k_per_group,
)
from tillbook.operators.running import running_totals
from tillbook.reports.measures import revenue, summarize
from tillbook.schema import PRODUCT_KEY, UNKNOWN_ITEM
from tillbook.workspace import pin


def _aggregate_by_product(sales: DataFrame, *measures: str) -> DataFrame:
    """Aggregate sales by product and checkpoint the result for reuse in both rankings and totals."""
    return pin(
        summarize(sales, *PRODUCT_KEY).select(*PRODUCT_KEY, "cents", *measures)
    ).frame


def _unit_price() -> Column:
    """Compute unit price with a single division of integer values, so equal prices yield identical doubles."""
    return ratio(col("cents"), col("units_sold") * 100.0)


def price_premium(sales: DataFrame, k: int = 10) -> DataFrame:
    """Compare the unweighted mean unit price of the top ``k`` products by revenue with that of all products."""
    products = _aggregate_by_product(sales, "units_sold")
    mean_price = avg(_unit_price())
    means = table_totals(
        products, {"products": count("*"), "catalogue_mean_price": mean_price}
    ).withColumn(
        "top_mean_price",
        scalar_aggregate(top_k(products, "cents", k, PRODUCT_KEY), mean_price),
    )
    premium = (ratio(col("top_mean_price"), col("catalogue_mean_price")) - 1) * 100
    return means.select(
        "products",
        "top_mean_price",
        "catalogue_mean_price",
        premium.alias("premium_pct"),
    )


def price_rank_in_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the in-category unit price rank of the top ``k`` products by revenue; rank 1 is the most expensive.

    Only these products are ranked, by counting the distinct higher prices in their category, which avoids a sort.
    """
    products = _aggregate_by_product(sales, "units_sold").withColumn(
        "unit_price", rounded_ratio(col("cents"), col("units_sold") * 100, places=4)
    )
    top_products = broadcast(top_k(products, "cents", k, PRODUCT_KEY))
    price_pairs = products.selectExpr("category", "unit_price AS neighbour_price").join(
        top_products, "category"
    )
    higher_price = when(
        col("neighbour_price") > col("unit_price"), col("neighbour_price")
    )
    rank_metrics = {
        "price_rank": count_distinct(higher_price) + 1,
        "category_products": count("*"),
    }
    return group_metrics(
        price_pairs, [*PRODUCT_KEY, "cents", "unit_price"], rank_metrics
    ).select(*PRODUCT_KEY, revenue(), "unit_price", *rank_metrics)


def price_correlation(sales: DataFrame) -> DataFrame:
    """Compute Pearson's r of unit price with revenue and with orders across products; null if either input is constant."""

    def correlation(x: str, y: str) -> Column:
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    products = summarize(sales, *PRODUCT_KEY).select(
        _unit_price().alias("price"), revenue(), "orders"
    )
    return table_totals(
        products,
        {
            "products": count("*"),
            "r_price_revenue": correlation("price", "revenue"),
            "r_price_orders": correlation("price", "orders"),
        },
    )


def product_tail(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the revenue share of the bottom ``k`` products by revenue, and their mean orders versus the overall mean."""
    products = _aggregate_by_product(sales, "orders")
    metrics = struct(
        count("*").alias("products"),
        avg("orders").alias("orders"),
        F.sum("cents").alias("cents"),
    )
    tail_metrics = scalar_aggregate(
        top_k(products, "cents", k, PRODUCT_KEY, ascending=True), metrics
    )
    return (
        table_totals(products, {"whole": metrics})
        .withColumn("tail", tail_metrics)
        .select(
            col("tail.products").alias("tail_products"),
            col("whole.products").alias("products"),
            col("tail.orders").alias("tail_mean_orders"),
            col("whole.orders").alias("mean_orders"),
            to_amount(col("tail.cents")).alias("tail_revenue"),
            percent(col("tail.cents"), col("whole.cents")).alias("tail_share_pct"),
        )
    )


def product_review_list(sales: DataFrame, max_share_pct: int = 1) -> DataFrame:
    """Return the lowest-revenue products whose cumulative share of category revenue is at most ``max_share_pct``."""
    products = _aggregate_by_product(sales, "orders", "last_date")
    cumulative_df = running_totals(
        products, ["category"], ["cents", "item"], {"cents": col("cents")}
    )
    running_cents = col("running_cents")
    total_cents = col("total_cents")
    return cumulative_df.filter(
        running_cents * 100 <= total_cents * max_share_pct
    ).select(
        *PRODUCT_KEY,
        revenue(),
        "orders",
        percent(running_cents, total_cents).alias("running_share_pct"),
        col("last_date").alias("last_sale"),
        datediff(scalar_aggregate(products, F.max("last_date")), "last_date").alias(
            "idle_days"
        ),
    )


def product_monthly_growth(sales: DataFrame) -> DataFrame:
    """Return each product's monthly revenue and growth relative to its previous month with sales."""
    growth = period_growth(
        summarize(sales, *PRODUCT_KEY, "year_month"),
        "year_month",
        "cents",
        within=PRODUCT_KEY,
    )
    return growth.select(
        *PRODUCT_KEY,
        "year_month",
        revenue(),
        "units_sold",
        col("previous_period").alias("previous_month"),
        "growth_pct",
    )


def price_changes(sales: DataFrame) -> DataFrame:
    """Return the months in which a product's modal price differs from its previous month with sales.

    The modal price is the one with the most orders (the lowest on ties), so a few off-list prices do not count
    as a change. Recovery imputes missing prices from an item's first price; this shows when that became stale.
    """
    known_item_sales = exclude_labels(sales, "item", [UNKNOWN_ITEM])
    group_keys = [*PRODUCT_KEY, "year_month"]
    raw_price_counts = group_metrics(
        known_item_sales, [*group_keys, "price_per_unit"], {"orders": count("*")}
    )
    price_counts = group_metrics(
        raw_price_counts,
        [*group_keys, price_key(col("price_per_unit")).alias("price")],
        {"orders": F.sum("orders")},
    )
    modal_prices = top_k_per_group(price_counts, group_keys, "orders", 1, ["price"])
    previous_price = lag("price").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("year_month")
    )
    changes = modal_prices.withColumn("previous_price", previous_price).filter(
        "price != previous_price"
    )
    change_pct = percent(col("price") - col("previous_price"), col("previous_price"))
    return changes.select(
        *group_keys, "previous_price", "price", change_pct.alias("change_pct"), "orders"
    )


def category_month_leaders(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` items by revenue per category and month, with their share of the group's revenue.

    Totals are joined in because a window aggregate would shuffle all of a category's items to a single task.
    """
    group_keys = ["year_month", "category"]
    items = pin(
        summarize(sales, *group_keys, "item").select(
            *group_keys, "item", "cents", "orders"
        )
    ).frame
    top_items = top_k_per_group(items, group_keys, "cents", k, ["item"])
    totals = group_metrics(items, group_keys, {"contest_cents": F.sum("cents")})
    share = percent(col("cents"), col("contest_cents")).alias("share_pct")
    return top_items.join(totals, group_keys).select(
        *group_keys, "place", "item", revenue(), "orders", share
    )
