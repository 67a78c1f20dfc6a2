"""Test export ingestion, validation and quarantine."""

import pytest

from fieldlake.plans import ingest
from fieldlake.sources.exports import (
    FILE_FORMATS,
    RAW_TEXT_COLUMN,
    read_entities,
    write_export,
)
from fieldlake.sources.readers import read_table
from fieldlake.sources.tables import Store
from tests.helpers import assert_same_rows, collect_rows, write_inputs


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("entity", ["visits", "trade_documents", "tenants"])
def test_export_round_trip_is_lossless(
    spark, awkward_dir, tmp_path, entity, file_format
):
    source_df = read_table(spark, awkward_dir, entity)
    path = str(tmp_path / "export")
    write_export(source_df, path, file_format)
    loaded_df = read_entities(spark, path, entity, file_format)
    assert loaded_df.dtypes == [*source_df.dtypes, (RAW_TEXT_COLUMN, "string")]
    assert_same_rows(
        collect_rows(loaded_df), [(*row, None) for row in collect_rows(source_df)]
    )


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed records are synthetic test data.
    header = "site_id,tenant_id,name,latitude,longitude,radius,company_id"
    valid = {
        "csv": [header, '1,t,"two\nlines",1.5,2,3,'],
        "json": ['{"site_id":1,"name":""}'],
    }
    malformed = {
        "csv": ["2,t,x,n/a,2,3,", "3,t"],
        "json": ['{"site_id":2,"radius":"wide"}', '{"si'],
    }
    for fmt in valid:
        input_dir = tmp_path / "in" / fmt / "sites"
        input_dir.mkdir(parents=True)
        (input_dir / "part").write_text("\n".join(valid[fmt] + malformed[fmt]) + "\n")

    store = Store(spark, tmp_path / "out")
    loaded_df = ingest.ingest_exports(
        spark, tmp_path / "in", store.path, ["sites"], list(valid)
    )
    assert collect_rows(loaded_df, "file_format", "label") == [
        ("csv", "two\nlines"),
        ("json", ""),
    ]
    quarantined = collect_rows(
        store.table("export_quarantine").read(), "file_format", RAW_TEXT_COLUMN
    )
    assert quarantined == sorted(
        (fmt, text) for fmt in malformed for text in malformed[fmt]
    )


def test_invalid_base64_marks_record_as_malformed(spark, tmp_path):
    (tmp_path / "part").write_text('{"visit_id":1,"photo":"***"}\n')
    records_df = read_entities(spark, str(tmp_path), "visits", "json")
    assert collect_rows(records_df, "visit_id", RAW_TEXT_COLUMN) == [
        (1, '{"visit_id":1,"photo":"***"}')
    ]


def test_visit_ingest_splits_valid_and_quarantined_rows_idempotently(spark, tmp_path):
    valid_visit = dict(
        visit_id=1, partner_id=1, photo=b"\0\xff", check_in_latitude=-1.00000005
    )
    invalid_visit = dict(visit_id=2, purpose="", salesperson_employee_id=9)
    inputs = write_inputs(
        tmp_path / "in",
        tenants=[{"default_company_id": 3}],
        partners=[{"partner_id": 1}],
        visits=[valid_visit, invalid_visit] * 2,
    )
    store = Store(spark, tmp_path / "out")
    for _ in range(2):
        assert collect_rows(
            ingest.visit_ingest(spark, inputs, store.path), "visit_id", "problems"
        ) == [
            (1, ""),
            (2, "bad_purpose,no_partner,unknown_salesperson"),
        ]
    valid_df = store.table("valid_visits").read()
    columns = ("company_id", "state", "geofence_radius_m", "check_in_latitude", "photo")
    stored_rows = collect_rows(valid_df, *columns)
    assert stored_rows == [(3, "draft", 150.0, -1.0000001, b"\0\xff")]


def test_invalid_records_are_quarantined_with_all_columns(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        sites=[dict(site_id=1, name="", latitude=0.0, longitude=0.0, company_id=4)],
        employees=[dict(employee_id=1, parent_id=1, site_ids=[None, 1])],
    )
    store = Store(spark, tmp_path / "out")
    ingest.record_validation(spark, inputs, store.path)
    quarantined = collect_rows(
        store.table("record_quarantine").read(), "sites.company_id", "problems"
    )
    assert quarantined == [(4, ["missing_name", "missing_radius"])]


def test_change_feed_ingest_is_idempotent_and_reconciles_row_counts(spark, tmp_path):
    change = dict(seq=1, model="any", record_id=1)
    changes = [
        change,
        change,
        dict(change, seq=2, committed=False),
        dict(change, tenant_id="t2"),
    ]
    inputs = write_inputs(tmp_path / "in", tenants=[{}], record_changes=changes)
    store = Store(spark, tmp_path / "out")
    for _ in range(2):
        loaded_df = ingest.change_feed_ingest(spark, inputs, store.path)
        assert collect_rows(loaded_df, "tenant_id", "seq") == [("t1", 1)]
    report_df = store.table("change_feed_accounting").read()
    assert collect_rows(report_df) == [("t1", 3, 1, 1, 0, 1), ("t2", 1, 0, 0, 1, 0)]
