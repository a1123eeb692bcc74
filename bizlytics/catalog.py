"""Named jobs of the package, for the command line and the test suite.

Each entry maps a question's name to its job ``(spark, data_dir) -> DataFrame``
and, where one exists, the DuckDB statement that states the same result over
the raw tables registered as views under their own names.  Incremental jobs
(batch merges, streams) take their input as batches or a source folder and
are used through ``plans.ledger``, ``plans.subscription`` and ``streaming``.
"""

from __future__ import annotations

from bizlytics.plans import (
    campaigns, clickstream, delivery, delivery_planning, interest, ledger, loyalty, propensity, retail,
    subscription, weekly,
)

JOBS = {
    "retail_totals": (retail.totals, retail.TOTALS_SQL),
    "retail_product_totals": (retail.product_totals, retail.PRODUCT_TOTALS_SQL),
    "retail_basket_size": (retail.basket_size, retail.BASKET_SIZE_SQL),
    "retail_basket_quartiles": (retail.basket_quartiles, retail.BASKET_QUARTILES_SQL),
    "retail_basket_quartiles_approx": (retail.basket_quartiles_approx, None),
    "retail_basket_discount": (retail.basket_discount, retail.BASKET_DISCOUNT_SQL),
    "retail_member_split": (retail.member_split, retail.MEMBER_SPLIT_SQL),
    "retail_member_revenue": (retail.member_revenue, retail.MEMBER_REVENUE_SQL),
    "retail_top_products": (retail.top_products, retail.TOP_PRODUCTS_SQL),
    "retail_segment_totals": (retail.segment_totals, retail.SEGMENT_TOTALS_SQL),
    "retail_segment_leaders": (retail.segment_leaders, retail.SEGMENT_LEADERS_SQL),
    "retail_category_totals": (retail.category_totals, retail.CATEGORY_TOTALS_SQL),
    "retail_category_leaders": (retail.category_leaders, retail.CATEGORY_LEADERS_SQL),
    "retail_product_share": (retail.product_share, retail.PRODUCT_SHARE_SQL),
    "retail_segment_share": (retail.segment_share, retail.SEGMENT_SHARE_SQL),
    "retail_category_share": (retail.category_share, retail.CATEGORY_SHARE_SQL),
    "retail_penetration": (retail.penetration, retail.PENETRATION_SQL),
    "retail_top_triple": (retail.top_triple, retail.TOP_TRIPLE_SQL),
    "loyalty_spend": (loyalty.spend, loyalty.SPEND_SQL),
    "loyalty_visit_days": (loyalty.visit_days, loyalty.VISIT_DAYS_SQL),
    "loyalty_first_items": (loyalty.first_items, loyalty.FIRST_ITEMS_SQL),
    "loyalty_top_item": (loyalty.top_item, loyalty.TOP_ITEM_SQL),
    "loyalty_favourites": (loyalty.favourites, loyalty.FAVOURITES_SQL),
    "loyalty_first_as_member": (loyalty.first_as_member, loyalty.FIRST_AS_MEMBER_SQL),
    "loyalty_last_before_joining": (loyalty.last_before_joining, loyalty.LAST_BEFORE_JOINING_SQL),
    "loyalty_pre_member_spend": (loyalty.pre_member_spend, loyalty.PRE_MEMBER_SPEND_SQL),
    "loyalty_points": (loyalty.points, loyalty.POINTS_SQL),
    "loyalty_promo_points": (loyalty.promo_points, loyalty.PROMO_POINTS_SQL),
    "loyalty_member_rank": (loyalty.member_rank, loyalty.MEMBER_RANK_SQL),
    "subscription_journeys": (subscription.journeys, subscription.JOURNEYS_SQL),
    "subscription_trials_by_month": (subscription.trials_by_month, subscription.TRIALS_BY_MONTH_SQL),
    "subscription_starts_since": (subscription.starts_since, subscription.STARTS_SINCE_SQL),
    "subscription_churn_rate": (subscription.churn_rate, subscription.CHURN_RATE_SQL),
    "subscription_trial_churn": (subscription.trial_churn, subscription.TRIAL_CHURN_SQL),
    "subscription_second_plan": (subscription.second_plan, subscription.SECOND_PLAN_SQL),
    "subscription_snapshot": (subscription.snapshot, subscription.SNAPSHOT_SQL),
    "subscription_annual_upgrades": (subscription.annual_upgrades, subscription.ANNUAL_UPGRADES_SQL),
    "subscription_days_to_annual": (subscription.days_to_annual, subscription.DAYS_TO_ANNUAL_SQL),
    "subscription_upgrade_histogram": (subscription.upgrade_histogram, subscription.UPGRADE_HISTOGRAM_SQL),
    "subscription_downgrades": (subscription.downgrades, subscription.DOWNGRADES_SQL),
    "subscription_payments": (subscription.payments, subscription.PAYMENTS_SQL),
    "subscription_retention": (subscription.retention, subscription.RETENTION_SQL),
    "retail_basket_rules": (retail.basket_rules, None),
    "ledger_node_storage": (ledger.node_storage, ledger.NODE_STORAGE_SQL),
    "ledger_nodes": (ledger.unique_nodes, ledger.UNIQUE_NODES_SQL),
    "ledger_region_profile": (ledger.region_profile, ledger.REGION_PROFILE_SQL),
    "ledger_spell_days": (ledger.spell_days, ledger.SPELL_DAYS_SQL),
    "ledger_spell_percentiles": (ledger.spell_percentiles, ledger.SPELL_PERCENTILES_SQL),
    "ledger_spell_percentiles_approx": (ledger.spell_percentiles_approx, None),
    "ledger_by_type": (ledger.by_type, ledger.BY_TYPE_SQL),
    "ledger_deposit_profile": (ledger.deposit_profile, ledger.DEPOSIT_PROFILE_SQL),
    "ledger_active_customers": (ledger.active_customers, ledger.ACTIVE_CUSTOMERS_SQL),
    "ledger_closing_balance": (ledger.closing_balance, ledger.CLOSING_BALANCE_SQL),
    "ledger_balance_growth": (ledger.balance_growth, ledger.BALANCE_GROWTH_SQL),
    "weekly_clean": (weekly.clean, weekly.CLEAN_SQL),
    "weekly_weekdays": (weekly.weekdays, weekly.WEEKDAYS_SQL),
    "weekly_missing_weeks": (weekly.missing_weeks, weekly.MISSING_WEEKS_SQL),
    "weekly_txns_by_year": (weekly.txns_by_year, weekly.TXNS_BY_YEAR_SQL),
    "weekly_region_months": (weekly.region_months, weekly.REGION_MONTHS_SQL),
    "weekly_txns_by_platform": (weekly.txns_by_platform, weekly.TXNS_BY_PLATFORM_SQL),
    "weekly_platform_share": (weekly.platform_share, weekly.PLATFORM_SHARE_SQL),
    "weekly_demographic_share": (weekly.demographic_share, weekly.DEMOGRAPHIC_SHARE_SQL),
    "weekly_segment_share": (weekly.segment_share, weekly.SEGMENT_SHARE_SQL),
    "weekly_txn_size": (weekly.txn_size, weekly.TXN_SIZE_SQL),
    "weekly_impact": (weekly.impact, weekly.IMPACT_SQL),
    "weekly_impact_by_year": (weekly.impact_by_year, weekly.IMPACT_BY_YEAR_SQL),
    "weekly_impact_by_dimension": (weekly.impact_by_dimension, weekly.IMPACT_BY_DIMENSION_SQL),
    "delivery_clean_orders": (delivery.clean_orders, delivery.CLEAN_ORDERS_SQL),
    "delivery_clean_runs": (delivery.clean_runs, delivery.CLEAN_RUNS_SQL),
    "delivery_signup_weeks": (delivery.signup_weeks, delivery.SIGNUP_WEEKS_SQL),
    "delivery_volume": (delivery.volume, delivery.VOLUME_SQL),
    "delivery_completed_by_runner": (delivery.completed_by_runner, delivery.COMPLETED_BY_RUNNER_SQL),
    "delivery_completed_by_item": (delivery.completed_by_item, delivery.COMPLETED_BY_ITEM_SQL),
    "delivery_customer_mix": (delivery.customer_mix, delivery.CUSTOMER_MIX_SQL),
    "delivery_largest_order": (delivery.largest_order, delivery.LARGEST_ORDER_SQL),
    "delivery_changed_items": (delivery.changed_items, delivery.CHANGED_ITEMS_SQL),
    "delivery_both_changes": (delivery.both_changes, delivery.BOTH_CHANGES_SQL),
    "delivery_by_hour": (delivery.by_hour, delivery.BY_HOUR_SQL),
    "delivery_by_weekday": (delivery.by_weekday, delivery.BY_WEEKDAY_SQL),
    "delivery_pickup_minutes": (delivery.pickup_minutes, delivery.PICKUP_MINUTES_SQL),
    "delivery_prep_by_size": (delivery.prep_by_size, delivery.PREP_BY_SIZE_SQL),
    "delivery_distance": (delivery.distance, delivery.DISTANCE_SQL),
    "delivery_duration_range": (delivery.duration_range, delivery.DURATION_RANGE_SQL),
    "delivery_speed": (delivery.speed, delivery.SPEED_SQL),
    "delivery_success_rate": (delivery.success_rate, delivery.SUCCESS_RATE_SQL),
    "delivery_top_modifiers": (delivery.top_modifiers, delivery.TOP_MODIFIERS_SQL),
    "delivery_item_labels": (delivery.item_labels, delivery.ITEM_LABELS_SQL),
    "delivery_ingredient_lists": (delivery.ingredient_lists, delivery.INGREDIENT_LISTS_SQL),
    "delivery_ingredient_usage": (delivery.ingredient_usage, delivery.INGREDIENT_USAGE_SQL),
    "clickstream_ad_attribution": (campaigns.ad_attribution, campaigns.AD_ATTRIBUTION_SQL),
    "clickstream_campaign_uplift": (campaigns.campaign_uplift, campaigns.CAMPAIGN_UPLIFT_SQL),
    "delivery_courier_load": (delivery_planning.courier_load, delivery_planning.COURIER_LOAD_SQL),
    "delivery_menu_candidates": (delivery_planning.menu_candidates, delivery_planning.MENU_CANDIDATES_SQL),
    "ledger_overdrafts": (ledger.overdrafts, ledger.OVERDRAFTS_SQL),
    "subscription_revenue_bridge": (subscription.revenue_bridge, subscription.REVENUE_BRIDGE_SQL),
    "loyalty_membership_effect": (loyalty.membership_effect, loyalty.MEMBERSHIP_EFFECT_SQL),
    "interest_segments": (interest.segments, None),
    "weekly_sales_forecast": (weekly.sales_forecast, None),
    "clickstream_users": (clickstream.users, clickstream.USERS_SQL),
    "clickstream_monthly_visits": (clickstream.monthly_visits, clickstream.MONTHLY_VISITS_SQL),
    "clickstream_daily_visitors_approx": (clickstream.daily_visitors_approx, None),
    "clickstream_event_counts": (clickstream.event_counts, clickstream.EVENT_COUNTS_SQL),
    "clickstream_visit_rates": (clickstream.visit_rates, clickstream.VISIT_RATES_SQL),
    "clickstream_top_pages": (clickstream.top_pages, clickstream.TOP_PAGES_SQL),
    "clickstream_category_activity": (clickstream.category_activity, clickstream.CATEGORY_ACTIVITY_SQL),
    "clickstream_product_funnel": (clickstream.funnel, clickstream.FUNNEL_SQL),
    "clickstream_category_funnel": (clickstream.category_funnel, clickstream.CATEGORY_FUNNEL_SQL),
    "clickstream_top_products": (clickstream.top_products, clickstream.TOP_PRODUCTS_SQL),
    "clickstream_funnel_leaders": (clickstream.funnel_leaders, clickstream.FUNNEL_LEADERS_SQL),
    "clickstream_funnel_rates": (clickstream.funnel_rates, clickstream.FUNNEL_RATES_SQL),
    "clickstream_visit_summary": (clickstream.visit_summary, clickstream.VISIT_SUMMARY_SQL),
    "clickstream_ingest": (clickstream.ingest, clickstream.INGEST_SQL),
    "clickstream_purchase_propensity": (propensity.purchase_propensity, None),
    "interest_clean": (interest.clean, interest.CLEAN_SQL),
    "interest_monthly_rows": (interest.monthly_rows, interest.MONTHLY_ROWS_SQL),
    "interest_null_profile": (interest.null_profile, interest.NULL_PROFILE_SQL),
    "interest_null_share": (interest.null_share, interest.NULL_SHARE_SQL),
    "interest_orphan_keys": (interest.orphan_keys, interest.ORPHAN_KEYS_SQL),
    "interest_record_counts": (interest.record_counts, interest.RECORD_COUNTS_SQL),
    "interest_detail": (interest.detail, interest.DETAIL_SQL),
    "interest_before_created": (interest.before_created, interest.BEFORE_CREATED_SQL),
    "interest_always_present": (interest.always_present, interest.ALWAYS_PRESENT_SQL),
    "interest_coverage_curve": (interest.coverage_curve, interest.COVERAGE_CURVE_SQL),
    "interest_rows_removed": (interest.rows_removed, interest.ROWS_REMOVED_SQL),
    "interest_coverage_contrast": (interest.coverage_contrast, interest.COVERAGE_CONTRAST_SQL),
    "interest_kept_by_month": (interest.kept_by_month, interest.KEPT_BY_MONTH_SQL),
    "interest_peak_composition": (interest.peak_composition, interest.PEAK_COMPOSITION_SQL),
    "interest_best_ranked": (interest.best_ranked, interest.BEST_RANKED_SQL),
    "interest_volatile": (interest.volatile, interest.VOLATILE_SQL),
    "interest_volatile_extremes": (interest.volatile_extremes, interest.VOLATILE_EXTREMES_SQL),
    "interest_monthly_top": (interest.monthly_top, interest.MONTHLY_TOP_SQL),
    "interest_frequent_top": (interest.frequent_top, interest.FREQUENT_TOP_SQL),
    "interest_top_mean": (interest.top_mean, interest.TOP_MEAN_SQL),
    "interest_rolling_peak": (interest.rolling_peak, interest.ROLLING_PEAK_SQL),
    "retail_monthly_report": (retail.monthly_report, None),
    "clickstream_campaign_impact": (clickstream.campaign_impact, clickstream.CAMPAIGN_IMPACT_SQL),
    "delivery_recipe_rows": (delivery.recipe_rows, delivery.RECIPE_ROWS_SQL),
}
