"""Test change feed reports against hand-calculated expected values."""

from datetime import date

import pytest

from fieldlake.plans import estimates, notifications, outbox, retail
from tests.helpers import START, at, collect_rows, write_inputs

RULE = "product.pricelist.item"
PARTNER = "res.partner"
STOCK = "stock.quant"


@pytest.fixture
def report(spark, tmp_path):
    """Return a job runner that assigns seq from 1, then reverses and duplicates the changes."""

    def run(job, *changes, options=(), **tables):
        feed = [
            {"seq": seq, "record_id": 1, **change}
            for seq, change in enumerate(changes, 1)
        ]
        inputs = write_inputs(
            tmp_path, tenants=[{}], record_changes=feed[::-1] * 2, **tables
        )
        return collect_rows(job(spark, inputs, *options).drop("tenant_id"))

    return run


def leave(state, **overrides):
    return (
        dict(model="hr.leave", written_fields=["state"], state=state, employee_id=7)
        | overrides
    )


def test_contractor_roster_uses_latest_committed_change_per_partner(report):
    flags = {1: True, 2: True, 3: None, 4: True, 5: False}
    assert report(
        retail.contractor_roster,
        dict(model=PARTNER, record_id=1, op="unlink", committed=False),
        dict(model=PARTNER, record_id=2, written_fields=["name"]),
        dict(model=PARTNER, record_id=3, op="unlink"),
        dict(model=PARTNER, record_id=3, is_service_man=True),
        dict(model=PARTNER, record_id=4, op="unlink", is_service_man=True),
        dict(model=PARTNER, record_id=6, op="create", is_service_man=True),
        partners=[
            dict(partner_id=n, name=f"P{n}", is_service_man=f) for n, f in flags.items()
        ],
    ) == [(1, "P1", False), (3, "P3", True), (6, None, True)]


def test_catalog_dirty_set_merges_pricelist_and_rule_changes(report):
    assert report(
        retail.catalog_dirty_set,
        dict(model="product.template", op="unlink"),
        dict(model=RULE, record_id=9, pricelist_id=1),
        dict(model="product.pricelist"),
        dict(model="product.pricelist", txn_id=2),
        dict(model=PARTNER, is_service_man=True, written_fields=["name"]),
        dict(model="account.tax", tenant_id="unknown"),
    ) == [(1, "product.pricelist", 1, 2, 2), (2, "product.pricelist", 1, 1, 4)]


def test_stock_dirty_set_uses_before_image_only_when_location_is_written(report):
    row = dict(
        model=STOCK, location_id=1, product_id=1, old_location_id=2, old_product_id=1
    )
    locations = [
        (1, "internal", 10),
        (2, "internal", 20),
        (3, "customer", 10),
        (4, "internal", None),
    ]
    assert report(
        retail.stock_dirty_set,
        dict(row, written_fields=["location_id"]),
        dict(row, written_fields=["location_id"], old_location_id=1),
        dict(row, written_fields=["product_id"]),
        dict(row, location_id=3),
        dict(row, location_id=4),
        dict(row, product_id=2),
        stock_locations=[
            dict(location_id=n, usage=u, warehouse_id=w) for n, u, w in locations
        ],
        product_variants=[dict(product_id=1, template_id=5), dict(product_id=2)],
    ) == [(1, 10, 5, 3, 1), (1, 20, 5, 0, 1)]


def test_catalog_sync_gaps_reports_each_gap_type(report):
    assert report(
        retail.catalog_sync_gaps,
        dict(model="account.tax", op="unlink"),
        dict(model="pos.category", op="unlink"),
        dict(model="product.product", op="create"),
        dict(model="product.product", op="unlink"),
        dict(model=PARTNER, is_service_man=True),
        dict(model=PARTNER, is_service_man=True, written_fields=["is_service_man"]),
        dict(model=RULE),
        dict(model=STOCK, old_product_id=1),
        dict(
            model=STOCK, old_product_id=1, product_id=2, written_fields=["location_id"]
        ),
    ) == [
        ("account.tax", 1, "deleted", 1, 1),
        (RULE, 1, "orphan_rule", 1, 7),
        ("product.product", 1, "variant_changed", 2, 4),
        (PARTNER, 1, "contractor_edited", 1, 5),
        (STOCK, 1, "product_swapped", 1, 8),
    ]


def test_delta_pull_starts_strictly_after_last_sync_and_orders_by_seq(report):
    assert report(
        retail.catalog_delta_pull,
        dict(model="account.tax"),
        dict(model="pos.category", commit_ts=at(days=2)),
        dict(model="pos.category", commit_ts=at(days=1), txn_id=2, op="unlink"),
        dict(model=RULE, commit_ts=at(seconds=1e-6), pricelist_id=4),
        options=[START],
    ) == [
        ("pos.category", 1, 2, at(days=2), "drop"),
        ("product.pricelist", 4, 1, at(seconds=1e-6), "fetch"),
    ]


def test_leave_history_merges_consecutive_equal_states_including_null(report):
    assert report(
        notifications.leave_state_history,
        leave(None, op="create"),
        leave(None, employee_id=8),
        leave("validate", commit_ts=at(hours=2)),
        leave("refuse", committed=False),
        leave("validate", op="unlink", commit_ts=at(hours=1)),
    ) == [
        (1, 1, None, 7, START, at(hours=2), 2),
        (1, 2, "validate", 7, at(hours=2), at(hours=1), 1),
        (1, 3, "deleted", 7, at(hours=1), None, 1),
    ]


def test_misleading_leave_notices_flags_only_restored_decisions(report):
    restored = [leave(state) for state in ("validate", "refuse", "validate")]
    reversed_once = [
        leave(state, record_id=2) for state in ("validate", "validate", "refuse")
    ]
    actual = report(notifications.misleading_leave_notices, *restored, *reversed_once)
    assert actual == [(1, 7, "refuse", "validate", 3, 3)]


def test_event_volume_counts_duplicates_and_dates_changesets_by_first_change(report):
    assert report(
        outbox.tenant_event_volume,
        leave("refuse"),
        leave("refuse", txn_id=2),
        dict(model="account.tax", txn_id=3, commit_ts=at(hours=16)),
        dict(model="account.tax", txn_id=3, record_id=2),
        dict(model="account.tax", txn_id=4, committed=False),
    ) == [
        (date(2025, 3, 3), 3, 1, 3, 2, 0, 0, 0),
        (date(2025, 3, 4), 1, 0, 1, 0, 0, 1, 0),
    ]


def test_hot_product_threshold_includes_exactly_two_percent(report):
    changes = [dict(model=STOCK, product_id=n) for n in [1] * 195 + [2] * 4 + [3, None]]
    assert report(estimates.approx_hot_products, *changes) == [
        (1, 200, 195),
        (2, 200, 4),
    ]
