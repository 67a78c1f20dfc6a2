"""Registry that maps job names to job functions for the CLI."""

from fieldlake.plans import (
    attendance,
    estimates,
    geography,
    ingest,
    learning,
    nightly,
    notifications,
    outbox,
    retail,
    sales,
    tickets,
    visits,
    webhooks,
)

JOBS = {
    job.__name__: job
    for job in (
        nightly.nightly_run,
        ingest.ingest_exports,
        ingest.visit_ingest,
        ingest.change_feed_ingest,
        ingest.record_validation,
        ingest.change_feed_accounting,
        ingest.incomplete_transactions,
        visits.visit_geofence_scoring,
        visits.visit_compliance_report,
        visits.visit_geofence_refresh,
        visits.verdict_reversal_audit,
        visits.visit_search,
        visits.visits_in_period,
        visits.visit_group_counts,
        visits.latest_visits,
        visits.location_report,
        visits.customer_coverage,
        visits.geofence_radius_sweep,
        visits.team_compliance_rollup,
        attendance.attendance_build,
        attendance.attendance_late_merge,
        attendance.attendance_flip_repair,
        attendance.attendance_sites,
        attendance.punch_site_audit,
        attendance.site_nesting,
        attendance.attendance_visit_nesting,
        attendance.attendance_timesheet,
        attendance.attendance_exceptions,
        attendance.site_occupancy,
        attendance.employee_visit_log,
        sales.sales_attribution,
        sales.employee_activity_counts,
        sales.employee_documents,
        sales.documents_by_salesperson,
        sales.salesperson_scorecard,
        sales.visit_order_conversion,
        sales.collections_by_seller_and_collector,
        sales.order_to_cash,
        sales.settlement_groups,
        sales.open_receivables,
        sales.delivery_attribution_gaps,
        notifications.leave_notifications,
        notifications.employee_notifications,
        notifications.attendance_notifications,
        notifications.payment_notifications,
        notifications.leave_state_history,
        notifications.misleading_leave_notices,
        notifications.payment_invoice_refs,
        retail.catalog_changesets,
        retail.stock_changesets,
        retail.contractor_roster,
        retail.catalog_dirty_set,
        retail.stock_dirty_set,
        retail.catalog_delta_pull,
        retail.catalog_sync_gaps,
        retail.stock_on_hand_merge,
        retail.stockout_periods,
        retail.stale_pricelists,
        outbox.outbox_build,
        outbox.outbox_publish,
        outbox.changeset_supplements,
        outbox.outbox_dispatch,
        outbox.tenant_event_volume,
        webhooks.webhook_delivery_audit,
        webhooks.webhook_inbox,
        webhooks.webhook_dirty_records,
        webhooks.outbox_reconciliation,
        webhooks.webhook_replay_suspects,
        tickets.ticket_signature_check,
        tickets.ticket_audit,
        tickets.ticket_redemption,
        tickets.ticket_ledger_retention,
        tickets.latest_tickets,
        tickets.signin_daily_summary,
        tickets.operator_access_trail,
        tickets.signin_failure_bursts,
        geography.daily_route_distance,
        geography.impossible_travel,
        geography.reused_checkin_coordinates,
        geography.offsite_nearest_customer,
        geography.overlapping_sites,
        geography.customer_location_suggestions,
        geography.duplicate_customer_groups,
        geography.unlisted_site_discovery,
        estimates.approx_customer_reach,
        estimates.approx_distance_quantiles,
        estimates.approx_hot_products,
        estimates.approx_arrival_lag,
        learning.visit_order_model,
        learning.sales_territories,
        learning.transaction_volume_forecast,
        learning.visit_fraud_scores,
        learning.fraud_score_backtest,
    )
}
