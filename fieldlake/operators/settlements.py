"""Group payments and invoices linked by partial or combined settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.attribution import (
    SALESPERSON,
    get_attributed_invoices,
    filter_by_kind,
)
from fieldlake.operators.graph import connected_components, with_component
from fieldlake.sources.scratch import materialize


def settlement_groups(documents: DataFrame) -> DataFrame:
    """Return document counts, totals and distinct seller counts per group of linked documents.

    Each invoice is assigned to its lowest payment id, so the graph contains only payment nodes.
    Only invoices with multiple payments add edges.
    """
    payments = filter_by_kind(documents, "payment").withColumnRenamed("doc_id", "node")
    links = payments.selectExpr(
        "tenant_id", "node AS other", "explode(invoice_ids) AS doc_id"
    )
    invoice_key = ["tenant_id", "doc_id"]
    invoices = materialize(
        get_attributed_invoices(documents)
        .join(
            links.groupBy(*invoice_key).agg(F.min("other").alias("node")), invoice_key
        )
        .select(*invoice_key, "kind", "node", "amount", SALESPERSON)
    )
    components = connected_components(links.join(invoices, invoice_key))

    payment_nodes = payments.selectExpr(
        "tenant_id", "kind", "node", "amount", "node AS payment_id"
    )
    return (
        with_component(
            payment_nodes.unionByName(invoices, allowMissingColumns=True),
            components,
            "node",
        )
        .groupBy("tenant_id", "node")
        .agg(
            F.expr("min(payment_id) AS group_id"),
            F.expr("count_if(kind = 'payment') AS payments"),
            F.expr("count_if(kind = 'invoice') AS invoices"),
            F.expr("sum(if(kind = 'payment', coalesce(amount, 0), 0)) AS paid"),
            F.expr("sum(if(kind = 'invoice', coalesce(amount, 0), 0)) AS invoiced"),
            F.expr(f"count(DISTINCT {SALESPERSON}) AS sellers"),
        )
        .filter("invoices > 0")
        .drop("node")
    )
