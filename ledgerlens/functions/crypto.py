"""Base64url, HKDF-SHA256 and inflate for encrypted response envelopes.

AES-GCM itself runs in the JVM (``try_aes_decrypt``). Only HKDF (an HMAC
chain, RFC 5869) and gzip/zlib inflation need Python; both are Arrow-batched
pandas UDFs over binary columns.
"""

from __future__ import annotations

import gzip
import hashlib
import hmac
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def b64url_decode(col) -> Column:
    """Unpadded base64url text to binary; junk gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_binary(F.translate(c, "-_", "+/"), F.lit("base64"))


def hkdf_sha256(ikm: bytes, salt: bytes, info: bytes, length: int = 32) -> bytes:
    """HKDF-SHA256 (RFC 5869): extract with ``salt``, expand with ``info``."""
    prk = hmac.new(salt or b"\x00" * 32, ikm, hashlib.sha256).digest()
    out, block, counter = b"", b"", 1
    while len(out) < length:
        block = hmac.new(prk, block + info + bytes([counter]), hashlib.sha256).digest()
        out += block
        counter += 1
    return out[:length]


@F.pandas_udf(T.BinaryType())
def hkdf_key(ikm: pd.Series, salt: pd.Series, info: pd.Series) -> pd.Series:
    """Arrow-batched HKDF-SHA256 to a 32-byte key; null inputs give null."""
    out = []
    for k, s, i in zip(ikm, salt, info):
        if k is None or s is None or i is None:
            out.append(None)
        else:
            out.append(hkdf_sha256(bytes(k), bytes(s), str(i).encode("utf-8")))
    return pd.Series(out, dtype=object)


def inflate_bytes(data: bytes) -> bytes:
    """gunzip, else zlib-inflate, else the bytes as they are."""
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        pass
    try:
        return zlib.decompress(data)
    except zlib.error:
        return data


@F.pandas_udf(T.StringType())
def inflate_text(data: pd.Series) -> pd.Series:
    """Arrow-batched: inflate each plaintext and read it as UTF-8 text."""
    return pd.Series([None if d is None else inflate_bytes(bytes(d)).decode("utf-8", errors="replace")
                      for d in data], dtype=object)
