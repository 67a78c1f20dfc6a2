"""HMAC-SHA256 (RFC 2104) and base64url (RFC 4648) implemented with Spark's built-in functions.

Keys are joined from the tenants table, never passed as literals, which would appear in query plans.
Comparisons are not constant-time, so use these expressions for audits, not live authentication.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName, as_column

SIGNATURE_PREFIX = "sha256="


def hmac_key(secret: str) -> Column:
    """Derive the inner and outer HMAC pads from a secret column. Null or empty secrets give null.

    Compute this on the tenants side of a join to avoid recomputing it for every message.
    """
    block = f"rpad(if(octet_length({secret}) > 64, sha2({secret}, 256), hex({secret})), 128, '0')"

    def xor_block(mask: int) -> str:
        word = f"bigint(conv(substr({block}, at, 8), 16, 10)) ^ {mask}"
        words = f"transform(sequence(1, 128, 8), at -> lpad(hex({word}), 8, '0'))"
        return f"unhex(array_join({words}, ''))"

    pads = f"named_struct('inner', {xor_block(0x36363636)}, 'outer', {xor_block(0x5C5C5C5C)})"
    return F.expr(f"if({secret} != '', {pads}, NULL)")


def hmac_hex(key: ColumnOrName, message: ColumnOrName) -> Column:
    """Return the lowercase hex HMAC of a UTF-8 message, using a key from ``hmac_key``."""
    key = as_column(key)
    inner_hash = F.sha2(F.concat(key["inner"], as_column(message).cast("binary")), 256)
    return F.sha2(F.concat(key["outer"], F.unhex(inner_hash)), 256)


def body_signature(key: ColumnOrName, body: ColumnOrName) -> Column:
    """Return the ``sha256=<hex digest>`` signature sent with a webhook body."""
    return F.concat(F.lit(SIGNATURE_PREFIX), hmac_hex(key, body))


def decode_base64url(text: ColumnOrName) -> Column:
    """Decode a padded or unpadded base64url string to bytes. Invalid input returns null."""
    unpadded = F.substring_index(text, "=", 1)
    is_valid = as_column(text).rlike(r"\A[A-Za-z0-9_-]*+=*+\z") & (
        F.octet_length(unpadded) % 4 != 1
    )
    # Two replace calls are ten times as fast as one translate call.
    standard_b64 = F.replace(
        F.replace(unpadded, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
    )
    return F.when(is_valid, F.unbase64(standard_b64))
