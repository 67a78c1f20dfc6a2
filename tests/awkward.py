"""Compact edge-case test data with frequent ties, nulls, cycles and invalid values.

All names, secrets, tokens and addresses are synthetic. Malformed tokens and bodies are
intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.helpers import METRES_PER_DEGREE, compute_signature, token_of

BIG_ID = 2**40

# Tenant ID -> (time zone, centre coordinates, secret). The last tenant is omitted from ``tenants``.
TENANT_PROFILES = {
    "berlin": ("Europe/Berlin", (52.52, 13.405), "short"),
    'fiji "é"': ("Pacific/Fiji", (-16.8, 179.9999), "long-" * 20),
    "pole": ("+02:00", (89.9992, 10.0), "sécrèt-𝒵"),
    "equator": ("europe/berlin", (0.0004, -0.0003), "x" * 64),
    "disabled": ("America/Havana", (23.1, -82.4), ""),
    "unlisted": (None, (-33.9, 151.2), "unknown"),
}
NAMES = [
    "Sun Kiosk",
    "SUN  KIOSK",
    "sunkiosk",
    'Café "É", Ltd\n',
    "CAFÉ",
    "café",
    " ",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    4e-8,
    math.nan,
    math.inf,
    -math.inf,
    200.5,
    -1234.5,
]
RADII = [None, None, 0.0, -1.0, 40.0, 150.0, 400.0, 3e7, math.nan, math.inf]
# Job cutoff times and daylight saving time transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, month, day, hour, tzinfo=UTC)
    for month, day, hour in (
        (2, 28, 23),
        (3, 9, 5),
        (3, 11, 12),
        (3, 15, 0),
        (3, 20, 0),
        (3, 27, 0),
        (3, 30, 0),
        (3, 31, 22),
        (4, 3, 12),
        (4, 9, 22),
        (4, 10, 12),
    )
]
ACCOUNTS = [
    {"user_id": user_id, "login": login, "active": active, "share": share}
    for user_id, login, active, share in (
        (1, "u1", True, False),
        (2, "u2", True, False),
        (2, "second", False, True),
        (3, "u3", True, None),
        (4, "u4", None, False),
        (5, "u5", True, True),
        (6, None, True, False),
        (None, "nobody", True, False),
    )
]
# Fields that can appear in a write to each model.
MODEL_FIELDS = {
    "stock.quant": ["location_id", "product_id", "quantity"],
    "hr.leave": ["state", "name"],
    "hr.employee": ["job_id", "work_email", "name", "parent_id"],
    "hr.attendance": ["check_in", "check_out", "check_in_latitude"],
    "res.partner": ["is_service_man", "name"],
    **dict.fromkeys(
        """account.payment field.visit product.template product.product product.pricelist
        product.pricelist.item account.tax pos.payment.method pos.category HR.Leave""".split(),
        ["name", "state"],
    ),
}


class EdgeCaseDataGenerator:
    """Generate rows for every input table from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {"tenants": self._tenants()}
        table_specs = {
            "stock_locations": ("location_id", 6, self._location),
            "product_variants": ("product_id", 8, self._variant),
            "sites": ("site_id", 10, self._site),
            "employees": ("employee_id", 12, self._employee),
            "partners": ("partner_id", 45, self._partner),
            "visits": ("visit_id", 120, self._visit),
            "punches": ("punch_id", 150, self._punch),
            "record_changes": ("seq", 350, self._change),
            "ticket_attempts": ("attempt_id", 120, self._attempt),
        }
        for table, (id_column, count, make_row) in table_specs.items():
            rows = [
                {"tenant_id": tenant, id_column: row_id, **make_row(tenant)}
                for tenant in TENANT_PROFILES
                for row_id in (*range(1, count), BIG_ID)
            ]
            if count > 100:
                rows += self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
            self.random.shuffle(rows)
            tables[table] = rows
        tables["trade_documents"] = [
            {"tenant_id": tenant, "kind": kind, "doc_id": doc_id, **self._document()}
            for tenant in TENANT_PROFILES
            for kind in ("order", "delivery", "invoice", "payment", "Order")
            for doc_id in (*range(1, 30), BIG_ID)
        ]
        tables["webhook_deliveries"] = [
            {"delivery_id": n, **self._delivery()} for n in range(400)
        ]
        tables["change_receipts"] = [
            {
                "tenant_id": change["tenant_id"],
                "seq": change["seq"],
                "received_at": self._time(),
            }
            for change in self.random.choices(tables["record_changes"], k=3_000)
        ]
        tables["visit_callbacks"] = [
            {
                "tenant_id": tenant,
                "visit_id": n,
                "reply": self._pick("denied", "confirmed", None),
            }
            for tenant in TENANT_PROFILES
            for n in range(1, 150, 4)
        ]
        return tables

    def _pick(self, *values):
        return self.random.choice(values)

    def _mostly(self, default, *alternatives, share=0.15):
        return self._pick(*alternatives) if self.random.random() < share else default

    def _id(self, max_id):
        return self._mostly(self.random.randint(1, max_id), None, BIG_ID, 999)

    def _ids(self, max_id):
        return self._mostly(
            [self._id(max_id) for _ in range(self._pick(1, 1, 2, 3))], None, []
        )

    def _time(self):
        offset_s = self._pick(
            0, 0, 0, -1e-6, 1e-6, 0.75, 59.5, 60, 300, 600, 57_600, 57_601
        )
        offset_s = self._mostly(offset_s, self.random.uniform(-3e5, 3e5), share=0.3)
        return self._pick(*BOUNDARY_TIMESTAMPS) + timedelta(seconds=offset_s)

    def _point(self, tenant, prefix="", spread_m=160):
        latitude, longitude = TENANT_PROFILES[tenant][1]
        if self.random.random() < 0.8:
            north_m, east_m = (self.random.uniform(-spread_m, spread_m) for _ in "ne")
            north_m *= self._mostly(1, 300, share=0.06)
            longitude += east_m / METRES_PER_DEGREE / math.cos(math.radians(latitude))
            latitude += north_m / METRES_PER_DEGREE
        longitude = (longitude + 180) % 360 - 180
        return {
            f"{prefix}latitude": self._mostly(latitude, *EDGE_CASE_NUMBERS, share=0.07),
            f"{prefix}longitude": self._mostly(
                longitude, *EDGE_CASE_NUMBERS, share=0.07
            ),
        }

    def _amount(self):
        return self._pick(
            None, Decimal("12.5"), Decimal("-0.001"), Decimal("999999999999999.999")
        )

    def _tenants(self):
        return [
            {
                "tenant_id": tenant,
                "tz": tz,
                "default_company_id": [7, None][index % 2],
                "integration_uid": [2, 2, None][index % 3],
                "webhook_url": [" ", "https://hooks.invalid/"][index % 2],
                "webhook_secret": secret,
                "ticket_secret": secret,
                "accounts": None if tenant == "equator" else [None, *ACCOUNTS],
            }
            for index, (tenant, (tz, _, secret)) in enumerate(
                list(TENANT_PROFILES.items())[:-1]
            )
        ]

    def _location(self, _tenant):
        usage = self._mostly("internal", "customer", "Internal", None)
        return {"usage": usage, "warehouse_id": self._pick(2, 2, 11, 11, BIG_ID, None)}

    def _variant(self, _tenant):
        return {"template_id": self._pick(9, 10, 100, -3, 70_000, BIG_ID, None)}

    def _site(self, tenant):
        radius = self._mostly(30.0, *RADII, share=0.5)
        values = {
            "name": self._pick(*NAMES),
            "radius": radius,
            "company_id": self._id(2),
        }
        return {**values, **self._point(tenant)}

    def _employee(self, _tenant):
        return {
            "name": self._pick(*NAMES),
            "parent_id": self._id(11),
            "traceable_type": self._pick(
                *["Company Site"] * 4, "Traceable", "company site", None
            ),
            "site_ids": self._ids(9),
        }

    def _partner(self, tenant):
        values = {
            "name": self._pick(*NAMES),
            "is_service_man": self._pick(True, False, None),
        }
        return {**values, **self._point(tenant, "partner_", spread_m=110)}

    def _visit(self, tenant):
        return {
            "partner_id": self._mostly(self._id(3), self._id(44), share=0.3),
            "salesperson_employee_id": self._id(3),
            "user_id": self._pick(None, 2),
            "company_id": self._pick(None, 1),
            "check_in": self._mostly(self._time(), None),
            "check_out": self._mostly(self._time(), None),
            "received_at": self._time(),
            "purpose": self._pick("sales", "collection", "delivery", "Sales", "", None),
            "outcome": self._pick(
                *["order_placed"] * 2, "follow_up", "no_order", "", None
            ),
            "state": self._pick("draft", "open", "done", "done", "done ", None),
            "geofence_radius_m": self._pick(*RADII),
            "notes": self._pick(*NAMES, " a\r\nb\\", "n/a", "x" * 5_000),
            "photo": self._pick(None, b"", self.random.randbytes(200)),
            **self._point(tenant, "check_in_"),
            **self._point(tenant, "check_out_"),
        }

    def _punch(self, tenant):
        employee_id = self._mostly(1, *range(2, 12), 999, BIG_ID, share=0.65)
        values = {
            "employee_id": employee_id,
            "ts": self._time(),
            "received_at": self._time(),
        }
        return {**values, **self._point(tenant, spread_m=220)}

    def _document(self):
        text_columns = ("name", "journal_name", "method_line_name", "memo", "ref")
        return {
            "created_at": self._time(),
            "partner_id": self._id(3),
            "salesperson_employee_id": self._mostly(self._id(3), None, share=0.3),
            "collector_employee_id": self._pick(None, None, self._id(3)),
            "amount": self._amount(),
            "currency": self._pick("EUR", "eur", "", None),
            "order_id": self._id(29),
            "invoice_ids": self._ids(29),
            "move_type": self._pick(
                "out_invoice", "out_invoice", "out_refund", "entry", None
            ),
            "payment_type": self._mostly("inbound", "outbound", None),
            "partner_type": self._mostly("customer", "supplier", None),
            "payment_date": self._pick(None, date(2025, 3, 4)),
            "move_date": self._pick(None, date(2025, 1, 2)),
            **{name: self._pick(*NAMES, "", None) for name in text_columns},
        }

    def _change(self, tenant):
        model = self._pick(
            *MODEL_FIELDS, *["stock.quant", "hr.leave"] * 4, "account.payment"
        )
        default_op = "post" if model == "account.payment" else "write"
        fields = self.random.sample(MODEL_FIELDS[model], self._pick(1, 2))
        return {
            "txn_id": self._mostly(1, *range(2, 40), share=0.65),
            "committed": self._mostly(True, False, share=0.08),
            "commit_ts": self._time(),
            "write_date": self._time(),
            "actor_uid": self._pick(2, 3, None),
            "model": model,
            "op": self._mostly(
                default_op, "create", "create", "unlink", "Write", share=0.3
            ),
            "record_id": self._pick(1, 1, 2, 3, 9, 10, 25, 777, BIG_ID),
            "written_fields": self._mostly(fields, None, [], [None], [None, *fields]),
            "employee_id": self._id(3),
            "state": self._pick(
                *["validate", "refuse"] * 2, "confirm", "deleted", None
            ),
            "leave_type": self._pick(*NAMES),
            "pricelist_id": self._id(3),
            "is_service_man": self._pick(True, False, None),
            "quantity": self._amount(),
            "partner_id": self._id(3),
            "radius_m": self._pick(*RADII),
            **{name: self._id(5) for name in ("location_id", "old_location_id")},
            **{name: self._id(7) for name in ("product_id", "old_product_id")},
            **self._point(tenant),
        }

    def _attempt(self, tenant):
        ts = self._time()
        uid = self._mostly(self._pick(2, 3), 1, 4, 5, 6, 99)
        now = math.floor(ts.timestamp())
        claims = {
            "db": "main",
            "exp": now + self._mostly(self._pick(0, 120), -1, 121, share=0.06),
            "jti": self._mostly("hot", *"abcdefghÉé𝒵～", share=0.6),
            "uid": uid,
            "login": f"u{uid}",
            "op": self._pick("ann", "Ann", "", None, 5),
        }
        if self.random.random() < 0.2:
            bad_value = self._pick(
                None, "", True, False, 2.0, "2", -(2**63), 2**70, [2], {"uid": 2}
            )
            claims[self._pick(*claims)] = bad_value
        payload = json.dumps(claims, ensure_ascii=self._pick(True, False)).encode()
        bad_payloads = (
            b"",
            b"[]",
            b"\xff",
            payload + b"}",
            payload[:-1],
            payload[:-1] + b',"db":"main"}',
            "*",
        )
        token = token_of(
            self._mostly(payload, b" " + payload, *bad_payloads, share=0.08),
            TENANT_PROFILES[tenant][2],
        )
        bad_tokens = (
            None,
            "",
            "v1..",
            token[:-4],
            "V" + token[1:],
            *(token + suffix for suffix in "=.\n"),
        )
        return {
            "ts": ts,
            "token": self._mostly(token, *bad_tokens, share=0.1),
            "remote_addr": self._pick(
                "192.0.2.1", "192.0.2.1", "2001:db8::1", "", None
            ),
        }

    def _delivery(self):
        tenant = self._pick(*TENANT_PROFILES)
        received_at = self._time()
        ids_by_key = {"2": [1, 2, 2, BIG_ID], "a.b": [3, "4", 5.0, True, None, [6]]}
        ids_by_key = self._mostly(ids_by_key, {"2": 7}, [[8]], "x")
        message = {
            "tenant_id": self._mostly(tenant, "other", None, share=0.08),
            "event": self._pick(
                "catalog.changed", "stock.changed", "payment.received", "", None
            ),
            self._pick("models", "warehouses"): ids_by_key,
            "msg_key": self._pick("hr_leave.approved", 5),
            "dedupe_key": self._pick(
                "hr_leave:1:validate", "payment.received:2", "é", "", 7, None
            ),
            "employee_id": self._pick("3", 3),
            "customer_name": self._pick(*NAMES),
        }
        payload = json.dumps(message, ensure_ascii=self._pick(True, False))
        bad_payloads = (
            "",
            payload[:-1],
            payload + " x",
            f"[{payload}]",
            payload[:-1] + ',"event":1}',
        )
        body = self._mostly(payload, *bad_payloads)
        signed_at = int(received_at.timestamp()) - self._pick(0, 0, -9, 300, 301)
        signature = compute_signature(body, TENANT_PROFILES[tenant][2])
        return {
            "tenant_id": self._mostly(tenant, None, share=0.04),
            "body": self._mostly(body, None, body + " ", share=0.05),
            "signature": self._mostly(signature, None, signature.upper(), share=0.05),
            "signed_at": self._mostly(signed_at, None, share=0.05),
            "received_at": received_at,
        }
