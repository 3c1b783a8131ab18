"""Bearer header parsing and HS256 token checks as Spark column expressions.

Tokens are three base64url parts, ``header.payload.signature``, where header
and payload are JSON objects and the signature is HMAC-SHA256 of
``header.payload`` under a shared key. Spark has no HMAC function, so the
RFC 2104 construction is spelled out with two ``sha2`` calls over binary
concatenations; everything stays inside whole-stage code generation.

Key-derived pad bytes appear as literals in query plans; treat plans and
event logs of these jobs as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.timefmt import epoch_seconds, from_epoch_seconds

HS256_BLOCK = 64

# Verdicts of a token audit, in the order checks are made; the first failure wins.
VERDICTS = ("malformed", "bad_algorithm", "bad_signature", "not_yet_valid", "expired",
            "wrong_type", "bad_subject", "ok")

_B64URL = r"^[A-Za-z0-9_-]*\z"


def _hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > HS256_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HS256_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256(message: Column, key: str) -> Column:
    """HMAC-SHA256 (binary) of a binary column under ``key``."""
    inner_pad, outer_pad = _hmac_pads(key.encode("utf-8"))
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def b64url_decode(part: Column) -> Column:
    """Bytes of an unpadded base64url text; NULL when it is not valid base64url."""
    std = F.translate(part, "-_", "+/")
    return F.when(part.rlike(_B64URL) & (F.length(part) % 4 != 1),
                  F.try_to_binary(std, F.lit("base64")))


def b64url_encode(data: Column) -> Column:
    """Unpadded base64url text of a binary column."""
    std = F.regexp_replace(F.base64(data), r"[\r\n=]", "")
    return F.translate(std, "+/", "-_")


def bearer_token(header: Column) -> Column:
    """The second piece of an 'Authorization: Bearer <token>' header split on single spaces.

    NULL unless the header begins exactly with 'Bearer '; two spaces give an
    empty token and text after a further space is ignored.
    """
    return F.when(header.startswith("Bearer "), F.get(F.split(header, " "), 1))


def header_failure(header: Column) -> Column:
    """'missing_header' or 'bad_scheme' for headers that cannot carry a bearer token, else NULL."""
    return (F.when(header.isNull() | (header == F.lit("")), F.lit("missing_header"))
            .when(~header.startswith("Bearer "), F.lit("bad_scheme")))


def header_scheme(header: Column) -> Column:
    """Text before the first space of a header (the whole header if it has none)."""
    return F.substring_index(header, " ", 1)


def token_digest(token: Column) -> Column:
    """Lower-case SHA-256 hex of the token's UTF-8 bytes, as stored in sessions.token_hash."""
    return F.sha2(token, 256)


def _json_int(doc: Column, path: str) -> Column:
    return F.get_json_object(doc, path).try_cast("bigint")


HEADER_SCHEMA = "alg STRING, _corrupt_record STRING"
CLAIMS_SCHEMA = "sub STRING, type STRING, iat STRING, exp STRING, _corrupt_record STRING"

AUDIT_COLUMNS = ("verdict", "sub", "token_type", "user_id", "issued_at", "expires_at")


def with_token_audit(df: DataFrame, token: str, at: str, key: str, expected_type: str = "access") -> DataFrame:
    """Add the audit columns of the token in column ``token``, checked at time ``at``.

    Added columns: verdict (see VERDICTS), sub and token_type (claims as text),
    user_id (integer subject, only when the verdict is ok), issued_at and
    expires_at (claims as naive timestamps). The work is split into
    successive projections so that each token is split, decoded and parsed
    once, however many checks read the parts.
    """
    tmp = "__tok_"
    parts = F.split(F.col(token), r"\.")
    staged = df.withColumns({
        tmp + "n": F.size(parts),
        tmp + "p0": F.get(parts, 0),
        tmp + "p1": F.get(parts, 1),
        tmp + "p2": F.get(parts, 2),
    })
    p0, p1 = F.col(tmp + "p0"), F.col(tmp + "p1")
    staged = staged.withColumns({
        tmp + "header": F.try_validate_utf8(b64url_decode(p0).cast("string")),
        tmp + "payload": F.try_validate_utf8(b64url_decode(p1).cast("string")),
        tmp + "sig": b64url_decode(F.col(tmp + "p2")),
        tmp + "expected": hmac_sha256(F.to_binary(F.concat(p0, F.lit("."), p1), F.lit("utf-8")), key),
    })
    # One JSON parse per part; a corrupt-record column tells a JSON object from anything else.
    corrupt = {"columnNameOfCorruptRecord": "_corrupt_record"}
    staged = staged.withColumns({
        tmp + "h": F.from_json(F.col(tmp + "header"), HEADER_SCHEMA, corrupt),
        tmp + "c": F.from_json(F.col(tmp + "payload"), CLAIMS_SCHEMA, corrupt),
    })
    h, c = F.col(tmp + "h"), F.col(tmp + "c")
    staged = staged.withColumns({
        tmp + "formed": F.coalesce(
            F.col(token).isNotNull() & (F.col(tmp + "n") == 3)
            & h.isNotNull() & h["_corrupt_record"].isNull() & c.isNotNull() & c["_corrupt_record"].isNull()
            & F.col(tmp + "sig").isNotNull(), F.lit(False)),
        tmp + "alg_ok": F.coalesce(h["alg"] == F.lit("HS256"), F.lit(False)),
        tmp + "sig_ok": F.coalesce(F.col(tmp + "sig") == F.col(tmp + "expected"), F.lit(False)),
        "sub": c["sub"],
        "token_type": c["type"],
        tmp + "iat": c["iat"].try_cast("bigint"),
        tmp + "exp": c["exp"].try_cast("bigint"),
        tmp + "now": epoch_seconds(F.col(at)),
    })
    sub = F.col("sub")
    staged = staged.withColumn(tmp + "sub_id", F.when(sub.rlike(r"^[+-]?[0-9]+\z"), sub.try_cast("bigint")))
    iat, exp, now, sub_id = (F.col(tmp + c) for c in ("iat", "exp", "now", "sub_id"))
    verdict = (
        F.when(~F.col(tmp + "formed"), F.lit("malformed"))
        .when(~F.col(tmp + "alg_ok"), F.lit("bad_algorithm"))
        .when(~F.col(tmp + "sig_ok"), F.lit("bad_signature"))
        .when(F.coalesce(iat > now, F.lit(False)), F.lit("not_yet_valid"))
        .when(F.coalesce(exp <= now, F.lit(False)), F.lit("expired"))
        .when(~F.coalesce(F.col("token_type") == F.lit(expected_type), F.lit(False)), F.lit("wrong_type"))
        .when(sub_id.isNull() | (sub_id == F.lit(0)), F.lit("bad_subject"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.withColumn("verdict", verdict)
    staged = staged.withColumns({
        "user_id": F.when(F.col("verdict") == F.lit("ok"), sub_id),
        "issued_at": from_epoch_seconds(iat),
        "expires_at": from_epoch_seconds(exp),
    })
    return staged.drop(*[c for c in staged.columns if c.startswith(tmp)])


def sign_access_token(sub: Column, issued: Column, key: str, lifetime_seconds: int = 1800) -> Column:
    """The access token issued to ``sub`` at whole epoch second ``issued``.

    Header {"alg":"HS256","typ":"JWT"} and payload
    {"sub":"<sub>","iat":S,"exp":S+lifetime,"type":"access"}, compact JSON in
    that key order, base64url without padding, signed with ``key``.
    """
    header = b64url_encode(F.to_binary(F.lit('{"alg":"HS256","typ":"JWT"}'), F.lit("utf-8")))
    payload_json = F.concat(
        F.lit('{"sub":"'), sub.cast("string"), F.lit('","iat":'), issued.cast("string"),
        F.lit(',"exp":'), (issued + F.lit(lifetime_seconds)).cast("string"), F.lit(',"type":"access"}'))
    payload = b64url_encode(F.to_binary(payload_json, F.lit("utf-8")))
    signing_input = F.concat(header, F.lit("."), payload)
    sig = b64url_encode(hmac_sha256(F.to_binary(signing_input, F.lit("utf-8")), key))
    return F.concat(signing_input, F.lit("."), sig)
