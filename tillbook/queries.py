"""Public query entry points. Each takes a SparkSession and the input data directory.

Queries that wrap a job run it against a scratch warehouse and return its output table, so they
can be run on any data without modifying production tables.
"""

from tillbook.jobs.balances import stock_balance_refresh
from tillbook.jobs.batch_lifecycle import batch_lifecycle_refresh
from tillbook.jobs.catch_up import listed_sites_catch_up
from tillbook.jobs.count_differences import anchor_diff_rebuild
from tillbook.jobs.crm import crm_orders_load
from tillbook.jobs.discounts import discount_types_daily_load
from tillbook.jobs.hourly import hourly_orders_load
from tillbook.jobs.intake import response_intake
from tillbook.jobs.landed import (
    landed_crm_load,
    landed_crm_null_key_append,
    landed_discount_load,
    landed_hourly_load,
    landed_margin_load,
    landed_reports_run,
    landed_stock_load,
    landed_timeline_load,
)
from tillbook.jobs.margin import margin_daily_load, margin_late_lines_refresh
from tillbook.jobs.margin_history import margin_restatement_history
from tillbook.jobs.nightly import nightly_default_run
from tillbook.jobs.payroll import payroll_daily_load
from tillbook.jobs.stock import (
    stock_lookback_reload,
    stock_stored_repair,
    stock_touched_documents_reload,
    stock_transactions_load,
)
from tillbook.jobs.stock_chain import stock_job_end_to_end, stock_job_fresh_plan
from tillbook.jobs.timeline import delivery_timeline_backfill, delivery_timeline_load
from tillbook.models.delivery_times import delivery_minutes_model, late_delivery_risk
from tillbook.models.hourly_orders import hourly_orders_forecast
from tillbook.models.segments import customer_segments
from tillbook.models.stock_usage import stock_usage_forecast
from tillbook.quality.deliveries import (
    delivery_order_orphans,
    delivery_timeline_faults,
    timeline_key_collisions,
    timeline_stale_rows,
)
from tillbook.quality.landed_loads import (
    landed_load_audit,
    landed_refusals,
    landed_report_crosscheck,
    stock_vanished_documents,
)
from tillbook.quality.payroll import payroll_row_quarantine, payroll_unreadable_amounts
from tillbook.quality.responses import (
    backfill_gap_chunks,
    discount_duplicate_keys,
    response_field_drift,
    response_first_rows,
)
from tillbook.quality.sales import (
    crm_key_collisions,
    late_arrival_profile,
    sales_filter_funnel,
)
from tillbook.quality.sites import site_spelling_variants
from tillbook.quality.stock import (
    product_number_conflicts,
    stock_cut_documents,
    stock_negative_spells,
)
from tillbook.reports.batches import (
    batch_age_profile,
    stock_count_to_count_variance,
    stock_fifo_batches,
    stock_shrinkage_ranking,
)
from tillbook.reports.couriers import courier_scorecard, courier_trips
from tillbook.reports.customers import (
    customer_cohort_retention,
    customer_identity_clusters,
    customer_rfm_scores,
    reorder_after_late_delivery,
)
from tillbook.reports.deliveries import (
    delivery_on_time_daily,
    delivery_stage_durations,
    delivery_timeline_report,
    kitchen_peak_concurrency,
    lateness_by_hourly_load,
)
from tillbook.reports.estimates import (
    approx_active_customers,
    approx_delivery_quantiles,
    approx_frequent_phones,
    approx_orders_rollup,
)
from tillbook.reports.profit import (
    ad_budget_revenue_fit,
    courier_cost_per_delivery,
    daily_site_profit,
    weekly_labour_share,
)
from tillbook.reports.sales import (
    discount_mix_weekly,
    hourly_load_profile,
    revenue_anomaly_days,
    revenue_trend_daily,
    sales_report_by_spec,
    sales_report_subtotals,
    service_margin_ranking,
)
from tillbook.reports.stock import (
    stock_day_key_turnover,
    stock_days_of_cover,
    stock_movement_report,
    stock_period_preview,
)
from tillbook.streaming.crm import stream_crm_order_match, stream_landed_timeline
from tillbook.streaming.deliveries import stream_courier_shifts, stream_delivery_status
from tillbook.streaming.sales import stream_hourly_orders, stream_margin_daily
from tillbook.streaming.stock import stream_stock_transactions

__all__ = [name for name, value in list(globals().items()) if callable(value)]
