"""Test that changes are held until their payment, product or location arrives, then published exactly once."""

import json

import pytest
from fieldlake.operators.holding import (
    union_reference_records,
    resolve_item_status,
    extract_items,
)
from fieldlake.sources.scratch import materialize
from tests.helpers import (
    at,
    configured,
    make_df,
    collect_rows,
    rows_read,
)

RECORD_TABLES = ("trade_documents", "product_variants", "stock_locations")
PAYMENT = dict(
    kind="payment", payment_type="inbound", partner_type="customer", partner_id=5
)


def test_avoids_repeated_joins_when_references_exceed_broadcast_threshold(spark):
    num_changes, num_products = 20_000, 5_000
    changes_df = make_df(
        spark, "record_changes", dict(model="stock.quant", location_id=1)
    )
    ids_df = spark.range(num_changes).selectExpr(
        "id AS seq", f"id % {2 * num_products} AS product_id"
    )
    changes_df = changes_df.drop(*ids_df.columns).crossJoin(ids_df)
    items_df = materialize(
        extract_items(changes_df).selectExpr("*", "commit_ts AS arrival")
    )
    variants = (dict(product_id=n, template_id=n) for n in range(num_products))
    references_df = union_reference_records(
        make_df(spark, "trade_documents", dict(PAYMENT, doc_id=7)),
        make_df(spark, "product_variants", *variants),
        make_df(
            spark,
            "stock_locations",
            dict(location_id=1, usage="internal", warehouse_id=3),
        ),
    )
    references_df, status_counts = materialize(references_df), []

    def collect_status_counts():
        status_counts.extend(
            collect_rows(
                resolve_item_status(items_df, references_df).groupBy("status").count()
            )
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            rows_read(spark, collect_status_counts)
            <= 3 * num_changes + 4 * num_products
        )
    assert status_counts == [("held", num_changes // 2), ("released", num_changes // 2)]
