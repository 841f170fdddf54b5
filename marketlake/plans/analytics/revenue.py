"""Sales and revenue analytics that count each order line exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    inline,
    lit,
    try_divide,
    when,
)

from marketlake.functions import casts
from marketlake.functions.calendar import utc_month
from marketlake.operators.frames import group_by_partition_range, all_not_null, total
from marketlake.operators.joins import skew_join
from marketlake.operators.running import running_sum, with_blockwise_running_aggregates
from marketlake.plans import entities
from marketlake.plans.gold.replenishment import GOLD_SCHEMA
from marketlake.plans.silver.views import CANCELED, SILVER_ORDERS
from marketlake.sources import Lake, Source, SourceLike, open_source
from marketlake.sources.catalog import read_view
from marketlake.workspace import materialize

# A product gets the first class whose threshold exceeds the revenue share of higher-ranked products.
_ABC_PERCENTAGES = {"A": 80, "B": 95}
# Enough counters to keep the estimation error within 0.05% of all sales at any product cardinality.
_BEST_SELLER_COUNTERS = 10_000
# Midpoint between the sales share that must be reported (0.2%) and the minimum allowed (0.1%).
_BEST_SELLER_SHARE = 0.0015


def _orders_with_state(source: Source) -> DataFrame:
    account_states = entities.accounts(source).select("customer_id", "customer_state")
    return skew_join(entities.orders(source), account_states, "customer_id", "left")


def sales_360(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    schema: str = GOLD_SCHEMA,
) -> DataFrame:
    """Write and publish ``gold/sales_360``: sales enriched with attributes from all three domains.

    Order-level attributes are combined first, so the sales rows are joined only twice.
    """
    tables = open_source(spark, source)
    output_table = Lake(spark, target).stored("gold/sales_360")
    payments = tables.table("raw_payments").withColumn(
        "paid", casts.finite_number("payment_value")
    )
    events = payments.unionByName(
        entities.scored_reviews(tables), allowMissingColumns=True
    )
    order_metrics = events.groupBy("order_id").agg(
        F.sum("paid").alias("order_paid"), avg("score").alias("order_score")
    )
    orders = _orders_with_state(tables).join(order_metrics, "order_id", "full")
    sales = skew_join(
        entities.sales(tables), entities.products(tables), "product_id", "left"
    )
    enriched_sales = skew_join(sales, orders, "order_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "customer_id",
        "order_status",
        "purchase_at",
        "customer_state",
        "product_category_name",
        col("listed_weight_g").alias("weight_g"),
        "order_paid",
        "order_score",
    )
    output_table.replace(enriched_sales)
    output_table.name_as(schema, "sales_360")
    return read_view(spark, schema, "sales_360")


def monthly_true_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare monthly revenue of paid, active orders with the total inflated by join fan-out.

    An order is active if any of its rows has a status other than canceled. The ``joined_`` columns
    count each line once per active order row and payment row, as ``validated_sales`` would.
    """
    tables = open_source(spark, source)
    active_orders = SILVER_ORDERS.read(tables).where(col("order_status") != CANCELED)
    orders = active_orders.groupBy("order_id").agg(
        count("*").alias("orders"), utc_month(F.min("purchase_at")).alias("month_start")
    )
    payment_counts = (
        tables.table("raw_payments")
        .groupBy("order_id")
        .agg(count("*").alias("payments"))
    )
    prices = tables.table("raw_items").select(
        "order_id", casts.cents("price").alias("cents")
    )
    line_totals = prices.groupBy("order_id").agg(
        count("cents").alias("lines"), F.sum("cents").alias("cents")
    )
    per_order = orders.join(payment_counts, "order_id").join(line_totals, "order_id")
    return (
        per_order.where(all_not_null("month_start", "cents"))
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("item_rows"),
            F.sum("cents").alias("revenue_cents"),
            F.sum(expr("lines * orders * payments")).alias("joined_rows"),
            F.sum(expr("cents * orders * payments")).alias("joined_revenue_cents"),
        )
    )


def order_payment_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile each order's amount due with its payments, in exact cents.

    The amount due is price plus freight. ``verdict`` is the first match among ``NO_ITEMS``,
    ``NO_PAYMENT``, ``UNREADABLE`` (any amount is missing or invalid), ``UNDERPAID``, ``OVERPAID``
    and ``MATCHED``.
    """
    tables = open_source(spark, source)

    def aggregate_by_order(
        table_name: str, amount_columns: list[str], count_alias: str, total_alias: str
    ) -> DataFrame:
        raw = tables.table(table_name).where(all_not_null("order_id"))
        parsed = raw.withColumns(
            {column: casts.cents(column) for column in amount_columns}
        )
        return parsed.groupBy("order_id").agg(
            count("*").alias(count_alias),
            sum(map(total, amount_columns)).alias(total_alias),
            count_if(~all_not_null(*amount_columns)).alias(f"unreadable_{count_alias}"),
        )

    amounts_due = aggregate_by_order(
        "raw_items", ["price", "freight_value"], "item_rows", "due_cents"
    )
    amounts_paid = aggregate_by_order(
        "raw_payments", ["payment_value"], "payment_rows", "paid_cents"
    )
    verdict = (
        when(col("item_rows") == 0, "NO_ITEMS")
        .when(col("payment_rows") == 0, "NO_PAYMENT")
        .when(
            col("unreadable_item_rows") + col("unreadable_payment_rows") > 0,
            "UNREADABLE",
        )
        .when(col("paid_cents") < col("due_cents"), "UNDERPAID")
        .when(col("paid_cents") > col("due_cents"), "OVERPAID")
        .otherwise("MATCHED")
    )
    totals = amounts_due.join(amounts_paid, "order_id", "full").fillna(0)
    return totals.select(
        "order_id",
        "item_rows",
        "payment_rows",
        "due_cents",
        "paid_cents",
        verdict.alias("verdict"),
    )


def revenue_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build a cube of sales, distinct orders and revenue by month, state and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, state = 2, category = 1),
    which distinguishes subtotals from groups with a null dimension value.
    """
    tables = open_source(spark, source)
    order_key = "order_id"
    month_key = "month_start"
    state_key = "customer_state"
    category_keys = ["product_category_name", "all_categories"]
    sales = skew_join(
        entities.sales(tables), entities.products(tables), "product_id", "left"
    )
    # An order has one month and one state but may span several categories. Aggregating to one row
    # per order and category, plus one per order, makes the distinct order counts additive.
    per_order = sales.groupingSets(
        [[order_key, category_keys[0]], [order_key]], order_key, category_keys[0]
    ).agg(
        grouping(category_keys[0]).alias(category_keys[1]),
        count("*").alias("total_sales"),
        F.sum("price").alias("revenue"),
    )
    orders = _orders_with_state(tables).withColumn(month_key, utc_month("purchase_at"))
    with_dimensions = skew_join(per_order, orders, order_key, "left").withColumn(
        "order_count", lit(1)
    )
    measures = ["total_sales", "order_count", "revenue"]
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    base_totals = with_dimensions.groupBy(month_key, state_key, *category_keys).agg(
        *sum_exprs
    )
    grouping_sets = [
        [*keys, *category_keys]
        for keys in ([month_key, state_key], [month_key], [state_key], [])
    ]
    rolled_up = (
        4 * grouping(month_key) + 2 * grouping(state_key) + col(category_keys[1])
    )
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        rolled_up.alias("rolled_up"), *sum_exprs
    )
    return cube.select("rolled_up", month_key, state_key, category_keys[0], *measures)


def payment_mix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Break down monthly payments by payment type.

    Payments are assigned to their order's purchase month. Those without a valid amount or purchase
    time are excluded, and a null payment type is reported as unknown.
    """
    tables = open_source(spark, source)
    payments = tables.table("raw_payments").withColumn(
        "cents", casts.cents("payment_value")
    )
    with_default_type = payments.fillna({"payment_type": entities.UNKNOWN})
    per_order = with_default_type.groupBy("order_id", "payment_type").agg(
        count("cents").alias("payments"), F.sum("cents").alias("cents")
    )
    orders = entities.orders_with_purchase_time(tables).withColumn(
        "month_start", utc_month("purchase_at")
    )
    with_month = skew_join(per_order.where(all_not_null("cents")), orders, "order_id")
    monthly_mix = with_month.groupBy("month_start", "payment_type").agg(
        F.sum("payments").alias("payment_rows"),
        count("*").alias("order_count"),
        F.sum("cents").alias("paid_cents"),
    )
    month_total = F.sum("paid_cents").over(Window.partitionBy("month_start"))
    return monthly_mix.withColumn("month_share", try_divide("paid_cents", month_total))


def product_abc_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank products by revenue and assign ABC classes: A covers the first 80% and B the next 15%.

    Only products with positive revenue are ranked, with ties broken by ID. A product that crosses a
    threshold stays in the higher class.
    """
    lines = (
        open_source(spark, source)
        .table("raw_items")
        .where(all_not_null("order_id", "product_id"))
    )
    per_product = lines.groupBy("product_id").agg(
        F.sum(casts.cents("price")).alias("revenue_cents")
    )
    revenues = materialize(per_product.where(col("revenue_cents") > 0))
    total_revenue = revenues.agg(total("revenue_cents")).first()[0]
    ranked = with_blockwise_running_aggregates(
        revenues,
        keys=[],
        order=[desc("revenue_cents"), "product_id"],
        products_before=running_sum(lit(1)),
        revenue_before=running_sum("revenue_cents"),
    )
    revenue_before = col("revenue_before")
    # Round thresholds up to whole cents to keep the comparison exact.
    class_exprs = [
        when(revenue_before < -(-total_revenue * percentage // 100), name)
        for name, percentage in _ABC_PERCENTAGES.items()
    ]
    return ranked.select(
        "product_id",
        "revenue_cents",
        (col("products_before") + 1).alias("revenue_rank"),
        try_divide(revenue_before + col("revenue_cents"), lit(total_revenue)).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def approx_best_sellers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find products with at least 0.2% of all sales using a fixed-size frequent-items sketch.

    Products below 0.1% are never returned. ``all_sales`` is exact, and the error in
    ``sales_estimate`` is less than 0.1% of ``all_sales``.
    """
    top_k = int(1 / _BEST_SELLER_SHARE)
    sketch = expr(f"approx_top_k_accumulate(product_id, {_BEST_SELLER_COUNTERS})")
    partition_groups = group_by_partition_range(
        entities.sales(open_source(spark, source))
    )
    sketches = partition_groups.agg(sketch.alias("sketch"), count("*").alias("sales"))
    combine_sql = f"approx_top_k_combine(sketch, {_BEST_SELLER_COUNTERS})"
    # Spark cannot merge zero sketches, so group by a dummy key: empty input then yields no groups.
    summary = sketches.groupBy(col("sales") > 0).agg(
        expr(f"approx_top_k_estimate({combine_sql}, {top_k})").alias("leaders"),
        F.sum("sales").alias("all_sales"),
    )
    top_products = summary.select(
        inline("leaders").alias("product_id", "sales_estimate"), "all_sales"
    )
    return top_products.where(
        col("sales_estimate") >= _BEST_SELLER_SHARE * col("all_sales")
    )
