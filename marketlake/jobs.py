"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.plans import housekeeping
from marketlake.plans.analytics import (
    baskets,
    customers,
    geography,
    revenue,
    satisfaction,
    shipping,
    stock,
)
from marketlake.plans.gold import daily_run, over_time, refresh, replenishment, reports
from marketlake.plans.ingest import copies, csv_loads, extracts, feed_history, replicas
from marketlake.plans.models import (
    delivery,
    demand,
    hubs,
    recommendations,
    review_risk,
    review_text,
    weights,
)
from marketlake.plans.quality import keys, plausibility, rules, screens, values, volume
from marketlake.plans.silver import domains, publish, sales, summaries
from marketlake.streaming import change_feeds, monitors, order_lines, sales_join

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        # Gold
        daily_run.replenishment_daily_run,
        over_time.replenishment_backfill,
        over_time.reorder_threshold_crossings,
        over_time.recent_sales_velocity,
        refresh.lake_full_refresh,
        refresh.live_lake_names,
        refresh.replenishment_incremental,
        replenishment.replenishment_gold,
        replenishment.source_sales_per_product,
        reports.replenishment_exclusions,
        reports.reorder_status_changes,
        reports.category_reorder_summary,
        # Ingest
        copies.source_columns,
        copies.raw_layer_copy,
        copies.domain_onboarding,
        extracts.consistent_order_sample,
        feed_history.product_history,
        feed_history.order_weight_as_of,
        feed_history.change_feed_lag,
        replicas.item_replica_merge,
        replicas.product_replica_merge,
        replicas.product_replica_drift,
        csv_loads.load_review_files,
        csv_loads.load_category_seed,
        # Silver
        domains.silver_layer,
        domains.transactions_federated_views,
        domains.logistics_federated_views,
        domains.publish_source_view,
        domains.data_product_catalog,
        publish.silver_products,
        publish.silver_orders,
        publish.silver_payments,
        publish.typed_items,
        publish.silver_order_items,
        publish.silver_sales,
        publish.silver_customers,
        publish.customer_profile,
        publish.silver_reviews,
        publish.silver_geolocation,
        publish.typed_reviews,
        publish.typed_geolocation,
        sales.validated_sales,
        sales.rejected_sales,
        sales.validated_sales_summary,
        sales.order_coverage,
        sales.order_null_profile,
        summaries.item_totals,
        summaries.largest_item_totals,
        summaries.transaction_table_counts,
        summaries.price_stats,
        summaries.clean_items_summary,
        # Quality
        keys.orphan_reviews,
        keys.review_order_integrity_check,
        keys.orphan_order_lines,
        keys.orphan_order_key_count,
        keys.foreign_key_audit,
        keys.repairable_orphans,
        keys.key_uniqueness_audit,
        plausibility.price_outliers,
        plausibility.events_before_purchase,
        rules.quality_rule_suite,
        screens.approx_orphan_screen,
        screens.approx_price_quantiles,
        values.cast_audit,
        values.unreadable_value_report,
        values.column_profile,
        values.approx_column_cardinality,
        volume.daily_volume_anomalies,
        # Analytics
        baskets.products_bought_together,
        baskets.frequent_bundles,
        baskets.copurchase_rank,
        customers.customer_value_scores,
        customers.customer_cohort_retention,
        customers.customer_identity_groups,
        customers.approx_active_buyers,
        geography.zip_centres,
        geography.geolocation_outliers,
        geography.city_name_standards,
        geography.sales_geo_grid,
        geography.nearby_customers,
        geography.delivery_zones,
        revenue.sales_360,
        revenue.monthly_true_revenue,
        revenue.order_payment_reconciliation,
        revenue.revenue_cube,
        revenue.payment_mix,
        revenue.product_abc_classes,
        revenue.approx_best_sellers,
        satisfaction.product_satisfaction,
        satisfaction.state_satisfaction_trend,
        satisfaction.seller_scorecard,
        shipping.late_shipment_rate,
        shipping.carrier_transit_times,
        stock.stock_reconciliation,
        stock.days_of_stock_cover,
        stock.stockout_episodes,
        stock.inventory_turnover,
        stock.reorder_policy_replay,
        # Models
        delivery.delivery_promise_model,
        demand.category_demand_forecast,
        hubs.delivery_hub_clusters,
        recommendations.product_recommendations,
        review_risk.low_review_risk_model,
        review_text.review_text_score_model,
        review_text.review_complaint_topics,
        weights.product_weight_imputation,
        weights.provisional_reorder_status,
        # Streaming
        change_feeds.product_replica_stream,
        change_feeds.change_log_archive_stream,
        monitors.orphan_reviews_stream,
        monitors.order_volume_stream,
        monitors.order_fulfilment_stream,
        order_lines.silver_items_stream,
        order_lines.replenishment_stream,
        sales_join.validated_sales_stream,
        # Housekeeping
        housekeeping.unused_folders,
        housekeeping.label_view,
    )
}
