"""Explicit schemas for all input tables. Schema inference is never used."""

SCHEMAS = {
    "tenants": """
        tenant_id string, tz string, default_company_id bigint, webhook_url string,
        webhook_secret string, ticket_secret string, integration_uid bigint,
        accounts array<struct<user_id: bigint, login: string, active: boolean, share: boolean>>
    """,
    "stock_locations": "location_id bigint, tenant_id string, usage string, warehouse_id bigint",
    "product_variants": "product_id bigint, tenant_id string, template_id bigint",
    "sites": """
        site_id bigint, tenant_id string, name string, latitude double, longitude double,
        radius double, company_id bigint
    """,
    "employees": """
        employee_id bigint, tenant_id string, name string, parent_id bigint, traceable boolean,
        traceable_type string, site_ids array<bigint>
    """,
    "partners": """
        partner_id bigint, tenant_id string, name string, partner_latitude double,
        partner_longitude double, is_service_man boolean
    """,
    "visits": """
        visit_id bigint, tenant_id string, partner_id bigint, salesperson_employee_id bigint,
        user_id bigint, company_id bigint, check_in timestamp, check_out timestamp,
        check_in_latitude double, check_in_longitude double,
        check_out_latitude double, check_out_longitude double,
        purpose string, outcome string, state string, geofence_radius_m double,
        notes string, signature binary, photo binary, received_at timestamp
    """,
    "punches": """
        punch_id bigint, tenant_id string, employee_id bigint, ts timestamp,
        latitude double, longitude double, received_at timestamp
    """,
    "attendances": """
        attendance_id bigint, tenant_id string, employee_id bigint,
        check_in timestamp, check_out timestamp,
        check_in_latitude double, check_in_longitude double,
        check_out_latitude double, check_out_longitude double,
        check_in_address string, check_out_address string, site_id bigint
    """,
    "employee_visits": """
        employee_visit_id bigint, tenant_id string, employee_id bigint, attendance_id bigint,
        date timestamp, check_out timestamp, location_in string, location_out string,
        check_in_latitude double, check_in_longitude double,
        check_out_latitude double, check_out_longitude double, check_in_address string
    """,
    "trade_documents": """
        doc_id bigint, tenant_id string, kind string, created_at timestamp, partner_id bigint,
        salesperson_employee_id bigint, amount decimal(18,3), currency string, order_id bigint,
        name string, move_type string, payment_type string, partner_type string,
        journal_name string, method_line_name string, memo string, ref string,
        payment_date date, move_date date, collector_employee_id bigint, invoice_ids array<bigint>
    """,
    "record_changes": """
        seq bigint, tenant_id string, txn_id bigint, committed boolean, commit_ts timestamp,
        write_date timestamp, actor_uid bigint, model string, op string, record_id bigint,
        written_fields array<string>, employee_id bigint, state string, leave_type string,
        pricelist_id bigint, is_service_man boolean, location_id bigint, product_id bigint,
        old_location_id bigint, old_product_id bigint, quantity decimal(18,3), partner_id bigint,
        latitude double, longitude double, radius_m double
    """,
    "change_receipts": "seq bigint, tenant_id string, received_at timestamp, txn_rows bigint",
    "visit_callbacks": "visit_id bigint, tenant_id string, called_at timestamp, reply string",
    "ticket_attempts": """
        attempt_id bigint, tenant_id string, ts timestamp, db string, token string,
        remote_addr string
    """,
    "webhook_deliveries": """
        delivery_id bigint, tenant_id string, body string, signature string, signed_at bigint,
        received_at timestamp
    """,
}

# Attendances and employee visits are only available as exports, not in the input directory.
INPUT_TABLES = tuple(
    name for name in SCHEMAS if name not in ("attendances", "employee_visits")
)
