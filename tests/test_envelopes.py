"""Key ranking and envelope decoding, with envelopes sealed here by Spark's own AES-GCM."""

import base64
import gzip
import json

from ledgerlens.functions.crypto import hkdf_sha256


def b64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def token(claims) -> str:
    # Made-up tokens for the test: header.claims.signature with no real signature.
    body = claims if isinstance(claims, str) else json.dumps(claims)
    return "eyJhbGciOiJub25lIn0." + b64url(body.encode()) + ".sig"


def test_hkdf_rfc5869_case_1():
    ikm = bytes.fromhex("0b" * 22)
    salt = bytes.fromhex("000102030405060708090a0b0c")
    info = bytes.fromhex("f0f1f2f3f4f5f6f7f8f9")
    okm = hkdf_sha256(ikm, salt, info, 42)
    assert okm.hex() == ("3cb25f25faacd57a90434f64d0362f2a2d2d0a90cf1a5a4c5db02d56ecc4c5bf"
                         "34007208d5b887185865")


def seal(spark, key_b64: str, kid: str, path: str, plaintext: bytes) -> str:
    """An envelope sealed with Spark's aes_encrypt under the HKDF key for ``path``."""
    salt, iv = b"0123456789abcdef", b"twelve-bytes"
    aad = f"bdw|v{kid}|{path}"
    key = hkdf_sha256(base64.urlsafe_b64decode(key_b64 + "=" * (-len(key_b64) % 4)), salt, aad.encode())
    row = spark.sql(
        "select aes_encrypt(unhex(:p), unhex(:k), 'GCM', 'DEFAULT', unhex(:iv), unhex(:aad)) as c",
        args={"p": plaintext.hex(), "k": key.hex(), "iv": iv.hex(), "aad": aad.encode().hex()}).first()
    ct = bytes(row.c)[len(iv):]
    return json.dumps({"kid": kid, "salt": b64url(salt), "iv": b64url(iv), "ct": b64url(ct)})
