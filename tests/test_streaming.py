"""Tests that streams match batch results regardless of micro-batching, ordering or restarts."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from fieldlake.plans.outbox_sql import OUTBOX_BUILD
from fieldlake.sources.readers import read_stream, read_table, table_path
from fieldlake.sources.tables import Store, Table
from fieldlake.streaming.visits import stream_visit_geofence
from tests.helpers import (
    at,
    append_input_file,
    collect_rows,
    compute_signature,
    query_duckdb_rows,
    write_inputs,
)


def fail_after_next_write(monkeypatch):
    """Raise after a table write, leaving the micro-batch partially applied and not checkpointed."""
    original_write = Table._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(Table, "_write", write_then_fail)


def assert_one_signed_event_per_key(result_df, input_dir):
    query = f"""SELECT tenant_id, dedupe_key, kind, seq, body FROM ({OUTBOX_BUILD})
                    WHERE dedupe_key IS NOT NULL"""
    events = query_duckdb_rows(input_dir, query)
    secrets = dict(
        query_duckdb_rows(input_dir, "SELECT tenant_id, webhook_secret FROM tenants")
    )
    actual = collect_rows(result_df.drop("record_id"))
    assert [row[:2] for row in actual] == sorted({event[:2] for event in events})
    for *event, signature in actual:
        assert tuple(event) in events and signature == compute_signature(
            event[-1], secrets[event[0]]
        )


def test_stream_handles_empty_micro_batch(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", visits=[{"visit_id": 1}])
    append_input_file(tmp_path / "in", "visits", [])
    visits_stream = read_stream(
        spark, table_path(input_dir, "visits"), "visits", files_per_batch=1
    )
    job = stream_visit_geofence(
        visits_stream, read_table(spark, input_dir, "partners"), Store(spark)
    )
    assert collect_rows(job.result(), "visit_id") == [(1,)]
    assert len(job.query.recentProgress) == 2
