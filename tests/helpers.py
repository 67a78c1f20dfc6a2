"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.sources.schemas import INPUT_TABLES, SCHEMAS
from fieldlake.sources.tables import Table

TENANT = "t1"
START = datetime(2025, 3, 3, 8, tzinfo=UTC)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

# The secrets and webhook URL are dummy test values.
WEBHOOK_SECRET = "made-up-webhook-secret"
TICKET_SECRET = "made-up-ticket-secret"
_DEFAULT_VALUES = {
    "tenant_id": TENANT,
    "webhook_url": "https://hooks.invalid/notify",
    "webhook_secret": WEBHOOK_SECRET,
    "ticket_secret": TICKET_SECRET,
    "db": "main",
    "txn_id": 1,
    "committed": True,
    "op": "write",
    **dict.fromkeys(
        ("ts", "received_at", "created_at", "commit_ts", "write_date"), START
    ),
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus the given days, hours, minutes or seconds."""
    return START + timedelta(**offset)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before(name: str) -> Iterator[None]:
    """Inject a failure just before table ``name`` is written and assert the block raises it."""
    original_write = Table._write

    def write_or_fail(table: Table, *args, **kwargs) -> Table:
        if table.path.endswith(f"/{name}"):
            raise RuntimeError("stopped on purpose")
        return original_write(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. Omitted columns use their default if defined, otherwise null."""
    schema, rows = _get_arrow_schema(table), list(rows)
    assert not {name for row in rows for name in row} - set(schema.names)
    return pa.Table.from_pylist([{**_DEFAULT_VALUES, **row} for row in rows], schema)


def make_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the given input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_input_file(input_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to an input table so streams never read a partial file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_writing"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``input_dir``. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, tables.get(table, ()))
    return str(input_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its tasks read from files after Parquet data skipping."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )


def query_duckdb_table(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def query_duckdb_rows(input_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same format as ``collect_rows``."""
    return _to_sorted_tuples(query_duckdb_table(input_dir, query))


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    """Assert that column names, non-nested types and rows match a DuckDB query's result."""
    actual = df.toArrow()
    expected = query_duckdb_table(input_dir, query)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def great_circle_distance_m(
    point_a: Sequence[float], point_b: Sequence[float]
) -> float:
    """Compute the great-circle distance in metres from the chord length between two points."""
    chord = math.dist(unit_vector(*point_a), unit_vector(*point_b))
    return 2 * 6_371_000 * math.asin(min(1.0, chord / 2))


def unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    """Convert latitude and longitude to an Earth-centred unit vector."""
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def compute_signature(body: str, secret: str = WEBHOOK_SECRET) -> str:
    """Compute a webhook signature using the standard library's HMAC-SHA256."""
    return (
        "sha256=" + hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()
    )


def encode_base64url(data: bytes) -> str:
    """Encode bytes as unpadded base64url."""
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def token_of(payload: dict | bytes | str, secret: str = TICKET_SECRET) -> str:
    """Build a signed token from a claims dict, raw bytes or an already encoded payload."""
    if isinstance(payload, dict):
        payload = json.dumps(payload).encode()
    signing_input = "v1." + (
        encode_base64url(payload) if isinstance(payload, bytes) else payload
    )
    return f"{signing_input}.{encode_base64url(hmac.digest(secret.encode(), signing_input.encode(), 'sha256'))}"


def make_claims(**overrides: object) -> dict:
    """Build test ticket claims that are valid at ``START``, then apply any overrides."""
    expiry = int(START.timestamp()) + 60
    return {
        "db": "main",
        "exp": expiry,
        "jti": "a",
        "uid": 2,
        "login": "u2",
        **overrides,
    }


def make_ticket_attempt(
    attempt_id: int, ts: datetime = START, remote_addr: str | None = None, **overrides
) -> dict:
    """Build a sign-in attempt row with a ticket that expires 60 seconds after ``ts``."""
    token = token_of(make_claims(exp=int(ts.timestamp()) + 60, **overrides))
    return dict(attempt_id=attempt_id, ts=ts, token=token, remote_addr=remote_addr)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_keys = [
        (0,) if v is None or isinstance(v, float) else (1, _to_comparable(v))
        for v in row
    ]
    return [exact_keys, [f"{v + 0.0:.4f}" for v in row if isinstance(v, float)]]


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, list | dict) else value


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-8)
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return _values_match(list(ours.items()), list(theirs.items()))
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    return ours == theirs
