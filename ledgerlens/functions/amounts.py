"""Money amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import jsonv
from .text import utrim, utrim_sql

AMOUNT_TYPE = "decimal(24,4)"

# Accepted spellings after trimming and removing commas and spaces: an optional
# sign, digits, an optional fraction; an exponent only after a decimal point
# (so "1.5e3" is 1500 but "1e3" is rejected, as the collectors' parser did).
_PLAIN = r"^[+-]?\p{Nd}+$"
_DECIMAL = r"^[+-]?\p{Nd}+\.\p{Nd}*([eE][+-]?\p{Nd}+)?$"


def clean_amount_text(col) -> Column:
    """Type amount text as decimal(24,4), rounding half-up; junk gives null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(utrim(c), r"[,\s]", "")
    ok = t.rlike(_PLAIN) | t.rlike(_DECIMAL)
    as_double = F.when(t.contains("e") | t.contains("E"), t.try_cast("double"))
    return F.when(ok, F.coalesce(as_double.try_cast(AMOUNT_TYPE),
                                 t.try_cast("decimal(38,10)").try_cast(AMOUNT_TYPE)))


def clean_amount_of(name: str) -> Column:
    """Type a staged JSON amount (see ``jsonv.add_fields``): numbers by value,
    text by ``clean_amount_text``, anything else null."""
    v, j, t = F.col(name), F.col(name + jsonv.JSON_SUFFIX), F.col(name + jsonv.TYPE_SUFFIX)
    return (F.when(t == "number", j.try_cast("decimal(38,10)").try_cast(AMOUNT_TYPE))
             .when(t == "string", clean_amount_text(jsonv.get(v, "$", "string"))))


def clean_amount_j(j: Column, src: Column, path: str, t: Column | None = None) -> Column:
    """Type a JSON-text amount staged by ``jsonv.stage_json``: numbers by value,
    text by ``clean_amount_text``, anything else null."""
    t = jsonv.type_of_text(j) if t is None else t
    return (F.when(t == "number", j.try_cast("decimal(38,10)").try_cast(AMOUNT_TYPE))
             .when(t == "string", clean_amount_text(jsonv.get(src, path, "string"))))


def amount_text_stage_sql(j: str, src: str, path: str, t: str) -> str:
    """SQL staging an amount's text form: trimmed, commas and spaces removed
    (null unless the JSON value is a string). Staged once, it is then read by
    ``amount_from_stage_sql`` without being recomputed per check."""
    text = jsonv.string_sql(j, src, path)
    return f"CASE WHEN {t} = 'string' THEN regexp_replace({utrim_sql(text)}, '[,\\\\s]', '') END"


def amount_from_stage_sql(j: str, t: str, staged: str) -> str:
    """SQL: the decimal amount of a JSON value from its JSON text ``j``, type
    ``t`` and staged text column ``staged``."""
    plain, dec = jsonv.sql_str(_PLAIN), jsonv.sql_str(_DECIMAL)
    c = staged
    as_double = f"CASE WHEN contains({c}, 'e') OR contains({c}, 'E') THEN try_cast({c} AS DOUBLE) END"
    from_text = (f"CASE WHEN {c} RLIKE {plain} OR {c} RLIKE {dec} THEN coalesce(try_cast({as_double} AS {AMOUNT_TYPE}), "
                 f"try_cast(try_cast({c} AS DECIMAL(38,10)) AS {AMOUNT_TYPE})) END")
    return (f"CASE WHEN {t} = 'number' THEN try_cast(try_cast({j} AS DECIMAL(38,10)) AS {AMOUNT_TYPE}) "
            f"WHEN {t} = 'string' THEN {from_text} END")
