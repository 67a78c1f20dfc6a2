"""Sales activity and conversion reports by salesperson."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.columns import first_matching_label
from fieldlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    seconds_between,
    utc_month,
)
from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.attribution import (
    IS_COLLECTION,
    IS_SALES_DOCUMENT,
    SALESPERSON,
    attribute_payments,
    get_attributed_invoices,
    filter_by_kind,
)
from fieldlake.operators.geofence import (
    CUSTOMER_KEY,
    SCORING_INPUTS,
    with_visit_distance,
    with_geofence_flag,
)
from fieldlake.operators.normalization import (
    apply_defaults,
    deduplicate_visits,
    round_coordinates,
)
from fieldlake.operators.sequences import running_max, with_window_measures
from fieldlake.sources.scratch import materialize

_COUNT_NAMES = {
    "order": "orders",
    "delivery": "deliveries",
    "invoice": "invoices",
    "payment": "payments",
}


def employee_visit_counts(employees: DataFrame, visits: DataFrame) -> DataFrame:
    """Add each employee's ``visits`` count, regardless of visit state."""
    counts = (
        deduplicate_visits(visits, SALESPERSON)
        .groupBy("tenant_id", F.col(SALESPERSON).alias("employee_id"))
        .agg(F.count("*").alias("visits"))
    )
    return employees.join(counts, EMPLOYEE_KEY, "left").fillna(0, "visits")


def employee_document_counts(
    employees: DataFrame, attributed_docs: DataFrame
) -> DataFrame:
    """Add each employee's counts of orders, deliveries, customer invoices and payments."""
    counts = (
        attributed_docs.filter(IS_SALES_DOCUMENT)
        .groupBy("tenant_id", F.col(SALESPERSON).alias("employee_id"))
        .agg(
            *(
                F.expr(f"count_if(kind = '{k}') AS {name}")
                for k, name in _COUNT_NAMES.items()
            )
        )
    )
    return employees.join(counts, EMPLOYEE_KEY, "left").fillna(
        0, list(_COUNT_NAMES.values())
    )


def employee_documents(
    employees: DataFrame, attributed_docs: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the union of sales documents and visits for the given employees."""
    common_cols = (f"{SALESPERSON} AS employee_id", "partner_id")
    documents = attributed_docs.filter(IS_SALES_DOCUMENT).selectExpr(
        "tenant_id",
        "kind",
        "doc_id AS record_id",
        *common_cols,
        "created_at AS happened_at",
    )
    visit_records = deduplicate_visits(
        visits, SALESPERSON, "partner_id", "check_in"
    ).selectExpr(
        "tenant_id",
        "'visit' AS kind",
        "visit_id AS record_id",
        *common_cols,
        "check_in AS happened_at",
    )
    records = documents.unionByName(visit_records)
    return records.join(employees, EMPLOYEE_KEY, "left_semi").select(*records.columns)


def documents_by_salesperson(
    attributed_docs: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count orders, deliveries and invoices per salesperson; null is the unassigned group."""
    names = employees.selectExpr(
        "tenant_id", f"employee_id AS {SALESPERSON}", "name AS salesperson_name"
    )
    return (
        attributed_docs.filter("kind IN ('order', 'delivery', 'invoice')")
        .groupBy("tenant_id", "kind", SALESPERSON)
        .agg(F.count("*").alias("documents"))
        .join(names, ["tenant_id", SALESPERSON], "left")
        .select("tenant_id", "kind", SALESPERSON, "salesperson_name", "documents")
    )


def collections_by_seller(documents: DataFrame) -> DataFrame:
    """Aggregate customer payments by seller, credited salesperson and currency."""
    return (
        attribute_payments(
            documents.filter(IS_COLLECTION), get_attributed_invoices(documents)
        )
        .groupBy(
            "tenant_id",
            "seller_id",
            F.col(SALESPERSON).alias("credited_id"),
            "currency",
        )
        .agg(
            F.expr("count(*) AS payments"), F.expr("sum(coalesce(amount, 0)) AS amount")
        )
    )


def scorecard(scored_visits: DataFrame, attributed_docs: DataFrame) -> DataFrame:
    """Aggregate activity per salesperson and UTC month, and rank salespeople by on-site visits."""
    visit_events = scored_visits.selectExpr(
        *CUSTOMER_KEY,
        SALESPERSON,
        "check_in AS ts",
        "'visit' AS kind",
        "within_geofence",
    )
    sales_events = attributed_docs.filter(
        f"kind = 'order' OR {IS_COLLECTION}"
    ).selectExpr("tenant_id", SALESPERSON, "created_at AS ts", "kind")
    scorecards = materialize(
        visit_events.unionByName(sales_events, allowMissingColumns=True)
        .filter(f"{SALESPERSON} IS NOT NULL")
        .groupBy(
            "tenant_id",
            F.col(SALESPERSON).alias("employee_id"),
            utc_month("ts").alias("report_month"),
        )
        .agg(
            F.expr("count_if(kind = 'visit') AS visits"),
            F.expr("count_if(within_geofence) AS on_site_visits"),
            F.expr("count(DISTINCT partner_id) AS customers"),
            F.expr("count_if(kind = 'order') AS orders"),
            F.expr("count_if(kind = 'payment') AS collections"),
        )
        .withColumn("on_site_share", F.try_divide("on_site_visits", "visits"))
    )
    # Rank the few distinct scores to avoid sorting a large tenant's salespeople in one partition.
    score_key = ["tenant_id", "report_month", "on_site_visits"]
    rank_window = Window.partitionBy("tenant_id", "report_month").orderBy(
        F.desc("on_site_visits")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        scorecards.groupBy(*score_key)
        .count()
        .select(*score_key, rank.cast("int").alias("month_rank"))
    )
    return scorecards.join(ranks, score_key).select(*scorecards.columns, "month_rank")


def visit_order_conversion(
    documents: DataFrame, visits: DataFrame, partners: DataFrame, lookback_hours: int
) -> DataFrame:
    """Link each order to the latest visit to its customer within the lookback, if there is one.

    This is an as-of join over one timeline per customer, which avoids a Cartesian product of
    visits and orders for frequently visited customers. Only the linked visits are scored.
    """
    orders = filter_by_kind(documents, "order").selectExpr(
        *CUSTOMER_KEY,
        "created_at AS ts",
        "doc_id AS order_id",
        f"{SALESPERSON} AS seller_id",
    )
    visit_cols = ["visit_id", SALESPERSON, *SCORING_INPUTS]
    visit_events = apply_defaults(visits, "visits").selectExpr(
        "tenant_id", "check_in AS ts", *visit_cols
    )
    # Visits have a null order_id, so they sort before orders with the same timestamp.
    timeline = with_window_measures(
        orders.unionByName(visit_events, allowMissingColumns=True),
        CUSTOMER_KEY,
        ["ts", "order_id", "visit_id"],
        drop_repeats=True,
        visit=running_max(
            F.when(F.col("order_id").isNull(), F.struct("ts", *visit_cols))
        ),
    )
    within_lookback = (
        F.col("lag_micros") <= lookback_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    linked_orders = (
        timeline.filter("order_id IS NOT NULL")
        .unionByName(orders.filter("partner_id IS NULL"), allowMissingColumns=True)
        .withColumn("lag_micros", micros_between("visit.ts", "ts"))
        .withColumn("visit", F.when(within_lookback, F.col("visit")))
        .select("tenant_id", "order_id", "seller_id", "lag_micros", "visit.*")
    )
    visit_exprs = {
        "lag_s": f"lag_micros div {MICROS_PER_SECOND}",
        "within_geofence": "within_geofence",
        "same_salesperson": f"coalesce(seller_id = {SALESPERSON}, false)",
    }
    orders_with_distance = with_visit_distance(
        round_coordinates(linked_orders), partners, "order_id"
    )
    return with_geofence_flag(orders_with_distance).selectExpr(
        "tenant_id",
        "order_id",
        "visit_id",
        *(
            f"if(visit_id IS NULL, NULL, {expr}) AS {name}"
            for name, expr in visit_exprs.items()
        ),
    )


def order_to_cash(documents: DataFrame) -> DataFrame:
    """Summarize each order's deliveries, customer invoices, inbound payments and current stage."""
    is_invoice = "kind = 'invoice' AND move_type = 'out_invoice'"
    event_cols = ("tenant_id", "kind", "created_at")
    order_events = documents.filter(
        f"kind IN ('order', 'delivery') OR {is_invoice}"
    ).selectExpr(
        *event_cols, "if(kind = 'order', doc_id, order_id) AS order_id", SALESPERSON
    )
    invoiced_orders = documents.filter(is_invoice).selectExpr(
        "tenant_id", "doc_id AS invoice_id", "order_id"
    )
    payment_events = (
        documents.filter("kind = 'payment' AND payment_type = 'inbound'")
        .selectExpr(*event_cols, "doc_id", "explode(invoice_ids) AS invoice_id")
        .join(invoiced_orders, ["tenant_id", "invoice_id"])
        .drop("invoice_id")
        .distinct()
    )
    first_ts_cols = {
        "order": "ordered_at",
        "delivery": "first_delivered_at",
        "invoice": "first_invoiced_at",
        "payment": "first_paid_at",
    }
    stages = {
        "paid": "payments > 0",
        "invoiced": "invoices > 0",
        "delivered": "deliveries > 0",
    }
    return (
        order_events.unionByName(payment_events, allowMissingColumns=True)
        .groupBy("tenant_id", "order_id")
        .agg(
            F.expr(f"max(if(kind = 'order', {SALESPERSON}, NULL)) AS {SALESPERSON}"),
            *(
                F.expr(f"count_if(kind = '{k}') AS {name}")
                for k, name in _COUNT_NAMES.items()
            ),
            *(
                F.expr(f"min(if(kind = '{k}', created_at, NULL)) AS {name}")
                for k, name in first_ts_cols.items()
            ),
        )
        .filter("orders > 0")
        .withColumn("seconds_to_cash", seconds_between("ordered_at", "first_paid_at"))
        .withColumn("stage", first_matching_label(stages, "ordered"))
        .drop("orders", "ordered_at")
    )
