"""JSON helpers on Spark's VARIANT type.

Collector bodies change shape from capture to capture, so they are parsed
once with ``try_parse_json`` and read with ``try_variant_get``. The fallback
rule used throughout the collectors is Python's ``or``: a value falls through
when it is null, ``""``, numeric zero, ``false`` or an empty object or array
(the string ``"0"`` does not), and the last operand is returned as it is.

Fallbacks need each operand's JSON type, so values are *staged*: ``add_fields``
puts each extracted value in its own variant column ``<name>`` next to its
JSON text ``<name>__j`` and its coarse type ``<name>__t``. Type and
truthiness are read from the first characters of the JSON text, which keeps
the generated code small (casting a variant to maps or arrays for every field
produces methods too large for whole-stage code generation). ``add_pick``
combines staged columns by name, so expression trees stay linear in the
number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPE_SUFFIX = "__t"
JSON_SUFFIX = "__j"


def parse(col) -> Column:
    """Parse JSON text to a variant; invalid JSON gives null."""
    return F.try_parse_json(col)


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """Read a path of a variant as a type; a missing path or bad cast gives null."""
    return F.try_variant_get(v, path if path.startswith("$") else f"$.{path}", type_)


def literal(value: str) -> Column:
    """A JSON string literal as a variant."""
    return F.parse_json(F.lit('"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'))


def type_of_text(j: Column) -> Column:
    """Coarse JSON type of JSON text: object, array, string, number, boolean or null."""
    first = F.substring(j, 1, 1)
    return (F.when(j.isNull() | (j == "null"), F.lit("null"))
             .when(first == "{", F.lit("object"))
             .when(first == "[", F.lit("array"))
             .when(first == '"', F.lit("string"))
             .when((j == "true") | (j == "false"), F.lit("boolean"))
             .otherwise(F.lit("number")))


def json_text(v: Column) -> Column:
    """A variant as JSON text (SQL null stays null)."""
    return F.to_json(v)


def jtype(v: Column) -> Column:
    """Coarse JSON type of a variant expression (prefer staged ``__t`` columns)."""
    return type_of_text(json_text(v))


def is_object(v: Column) -> Column:
    return F.coalesce(F.substring(json_text(v), 1, 1) == "{", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.substring(json_text(v), 1, 1) == "[", F.lit(False))


def add_typed(df: DataFrame, names) -> DataFrame:
    """Add ``<name>__j`` and ``<name>__t`` columns for existing variant columns."""
    names = list(names)
    df = df.withColumns({n + JSON_SUFFIX: json_text(F.col(n)) for n in names})
    return df.withColumns({n + TYPE_SUFFIX: type_of_text(F.col(n + JSON_SUFFIX)) for n in names})


def add_fields(df: DataFrame, src, fields: dict) -> DataFrame:
    """Stage ``{name: path}`` values of variant ``src`` as typed variant columns."""
    s = F.col(src) if isinstance(src, str) else src
    df = df.withColumns({n: get(s, p) for n, p in fields.items()})
    return add_typed(df, fields.keys())


def truthy_text(j: Column, t: Column) -> Column:
    """Python truthiness from JSON text and type (never null)."""
    return F.coalesce(
        F.when(t == "string", j != '""')
         .when(t == "number", j.try_cast("double") != 0)
         .when(t == "boolean", j == "true")
         .when(t == "object", j != "{}")
         .when(t == "array", j != "[]")
         .when(t == "null", F.lit(False)),
        F.lit(False))


def truthy_of(name: str) -> Column:
    """Python truthiness of a staged value (never null)."""
    return truthy_text(F.col(name + JSON_SUFFIX), F.col(name + TYPE_SUFFIX))


def add_pick(df: DataFrame, out: str, names) -> DataFrame:
    """Stage ``a or b or ... or last`` over staged columns as a new typed column."""
    *head, last = list(names)
    df = df.withColumns({"_b_" + n: truthy_of(n) for n in head})

    def chain(suffix):
        expr = None
        for n in head:
            cond = F.col("_b_" + n)
            expr = (F.when(cond, F.col(n + suffix)) if expr is None
                    else expr.when(cond, F.col(n + suffix)))
        return F.col(last + suffix) if expr is None else expr.otherwise(F.col(last + suffix))

    df = df.withColumns({out: chain(""), out + JSON_SUFFIX: chain(JSON_SUFFIX),
                         out + TYPE_SUFFIX: chain(TYPE_SUFFIX)})
    return df.drop(*["_b_" + n for n in head])


def _number_text(j: Column) -> Column:
    """JSON number text with integral values as plain digits (``5.0`` → ``5``)."""
    integral = j.try_cast("double")
    as_int = j.try_cast("decimal(38,0)").cast("string")
    return F.when(j.rlike(r"^-?[0-9]+$"), j).when(
        integral.isNotNull() & (integral == F.floor(integral)) & as_int.isNotNull(), as_int
    ).otherwise(j)


def text_of(name: str) -> Column:
    """A staged scalar as text: strings as they are, integral numbers as plain digits,
    other numbers as written; objects, arrays and null give null."""
    v, j, t = F.col(name), F.col(name + JSON_SUFFIX), F.col(name + TYPE_SUFFIX)
    return (F.when(t == "string", get(v, "$", "string"))
             .when(t == "number", _number_text(j))
             .when(t == "boolean", F.when(j == "true", F.lit("True")).otherwise(F.lit("False"))))


def int_text(v: Column) -> Column:
    """An integer from a JSON number without fraction or from integer text, else null."""
    j = json_text(v)
    t = type_of_text(j)
    s = F.trim(get(v, "$", "string"))
    d = j.try_cast("double")
    return (F.when(t == "number", F.when(d == F.floor(d), j.try_cast("decimal(38,0)")))
             .when(t == "string", F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(38,0)")))
             .try_cast("bigint"))


def int_of(name: str) -> Column:
    """An integer from a staged JSON number or integer text, else null."""
    v, j, t = F.col(name), F.col(name + JSON_SUFFIX), F.col(name + TYPE_SUFFIX)
    s = F.trim(get(v, "$", "string"))
    d = j.try_cast("double")
    return (F.when(t == "number", F.when(d == F.floor(d), j.try_cast("decimal(38,0)")))
             .when(t == "string", F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(38,0)")))
             .try_cast("int"))


def as_int_key(v: Column) -> Column:
    """An integer from a JSON number or integer text of a variant, else null."""
    return int_text(v).try_cast("int")


def double_of(name: str) -> Column:
    """A staged JSON number as double (text and other types give null)."""
    return F.when(F.col(name + TYPE_SUFFIX) == "number", F.col(name + JSON_SUFFIX).try_cast("double"))


def json_of(v: Column) -> Column:
    """A variant back to JSON text (null stays null)."""
    return F.when(v.isNotNull(), F.to_json(v))


def drop_staged(df: DataFrame, names) -> DataFrame:
    cols = []
    for n in names:
        cols += [n, n + TYPE_SUFFIX, n + JSON_SUFFIX]
    return df.drop(*[c for c in cols if c in df.columns])


# --- Lean staging: one JSON-text column per field --------------------------
#
# Jobs that read many fields of one record stage each field once as JSON text
# (``stage_json``) and build outputs with ``first_truthy`` / ``text_at``. Only
# string columns flow between the two projections, which keeps every
# operator's generated code within the JVM's method limits.

def stage_json(df: DataFrame, src: str, fields: dict) -> DataFrame:
    """Add one JSON-text column per ``{name: path}`` of the variant column ``src``."""
    return df.withColumns({n: json_text(get(F.col(src), p)) for n, p in fields.items()})


def add_types(df: DataFrame, names) -> DataFrame:
    """Add a ``<name>__t`` type column for each staged JSON-text column, so that
    later expressions test a column instead of repeating the type derivation."""
    return df.withColumns({n + TYPE_SUFFIX: type_of_text(F.col(n)) for n in names})


def _type(j: Column, t: Column | None) -> Column:
    return type_of_text(j) if t is None else t


def truthy_j(j: Column, t: Column | None = None) -> Column:
    """Python truthiness of a JSON-text value (never null)."""
    return truthy_text(j, _type(j, t))


def first_truthy(items) -> Column:
    """``a or b or ... or last`` over ``(json_text, value[, type])`` items, returning the value."""
    items = [tuple(i) + (None,) * (3 - len(i)) for i in items]
    *head, (_, last, _) = items
    expr = None
    for j, v, t in head:
        cond = truthy_j(j, t)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return last if expr is None else expr.otherwise(last)


def text_at(j: Column, src: Column, path: str, t: Column | None = None) -> Column:
    """Text of a staged scalar: strings unescaped, integral numbers as plain digits,
    other numbers as written, booleans as True/False; containers and null give null."""
    t = _type(j, t)
    return (F.when(t == "string", get(src, path, "string"))
             .when(t == "number", _number_text(j))
             .when(t == "boolean", F.when(j == "true", F.lit("True")).otherwise(F.lit("False"))))


def int_j(j: Column, t: Column | None = None) -> Column:
    """Integer of a JSON-text value: an integral number or integer text, else null."""
    t = _type(j, t)
    s = F.trim(F.regexp_extract(j, r'^"(.*)"$', 1))
    d = j.try_cast("double")
    return (F.when(t == "number", F.when(d == F.floor(d), j.try_cast("decimal(38,0)")))
             .when(t == "string", F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(38,0)")))
             .try_cast("bigint"))


def double_j(j: Column, t: Column | None = None) -> Column:
    """A JSON number as double; other types give null."""
    return F.when(_type(j, t) == "number", j.try_cast("double"))


def explode_staged(df: DataFrame, arr: Column, fields: dict, keep, objects_only: bool = True,
                   pos: str = "pos", elem: str = "elem") -> DataFrame:
    """Explode an ``array<variant>`` with each element's ``{name: path}`` fields
    staged as JSON text (plus ``<name>__t`` types) inside the array transform.

    Staging before the explode keeps later filters and projections on plain
    generator outputs. ``pos`` is the element's array index (from 0, counting
    skipped elements); non-objects are skipped when ``objects_only``.
    """
    def stage(x):
        return F.struct(x.alias(elem), F.substring(json_text(x), 1, 1).alias("_first"),
                        *[json_text(get(x, p)).alias(n) for n, p in fields.items()])

    out = df.select(*keep, F.posexplode(F.transform(arr, stage)).alias(pos, "_r"))
    if objects_only:
        out = out.filter(F.col("_r._first") == "{")
    out = out.select(*keep, F.col(pos).cast("int").alias(pos),
                     *[F.col("_r." + c).alias(c) for c in [elem, *fields]])
    return add_types(out, fields)


# --- The same rules as SQL text ---------------------------------------------
#
# Each helper below returns Spark SQL text for one expression. Jobs that
# derive many columns build them as text and hand the whole projection to
# ``selectExpr`` at once: the plan is the same as with Column objects, but it
# is built with one call into the JVM instead of one per expression node.

def sql_str(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_path(path: str) -> str:
    return sql_str(path if path.startswith("$") else f"$.{path}")


def type_sql(j: str) -> str:
    """Coarse JSON type of JSON text ``j`` (SQL)."""
    return (f"CASE WHEN {j} IS NULL OR {j} = 'null' THEN 'null' "
            f"WHEN substr({j}, 1, 1) = '{{' THEN 'object' WHEN substr({j}, 1, 1) = '[' THEN 'array' "
            f"WHEN substr({j}, 1, 1) = '\"' THEN 'string' WHEN {j} IN ('true', 'false') THEN 'boolean' "
            f"ELSE 'number' END")


def truthy_sql(j: str, t: str) -> str:
    """Python truthiness of a JSON-text value with type column ``t`` (SQL, never null)."""
    return (f"coalesce(CASE WHEN {t} = 'string' THEN {j} != '\"\"' "
            f"WHEN {t} = 'number' THEN try_cast({j} AS DOUBLE) != 0 "
            f"WHEN {t} = 'boolean' THEN {j} = 'true' WHEN {t} = 'object' THEN {j} != '{{}}' "
            f"WHEN {t} = 'array' THEN {j} != '[]' WHEN {t} = 'null' THEN false END, false)")


def number_text_sql(j: str) -> str:
    """JSON number text with integral values as plain digits (``5.0`` gives ``5``)."""
    d = f"try_cast({j} AS DOUBLE)"
    return (f"CASE WHEN {j} RLIKE '^-?[0-9]+$' THEN {j} "
            f"WHEN {d} IS NOT NULL AND {d} = floor({d}) AND try_cast({j} AS DECIMAL(38,0)) IS NOT NULL "
            f"THEN CAST(try_cast({j} AS DECIMAL(38,0)) AS STRING) ELSE {j} END")


def string_sql(j: str, src: str, path: str) -> str:
    """The text of a JSON string ``j``; only one with escapes is read from ``src`` again."""
    return (f"CASE WHEN instr({j}, '\\\\') = 0 THEN substr({j}, 2, length({j}) - 2) "
            f"ELSE try_variant_get({src}, {sql_path(path)}, 'string') END")


def text_at_sql(j: str, src: str, path: str, t: str) -> str:
    """Text of a staged scalar: strings unescaped, integral numbers as digits,
    other numbers as written, booleans as True/False; containers and null give null."""
    return (f"CASE WHEN {t} = 'string' THEN {string_sql(j, src, path)} "
            f"WHEN {t} = 'number' THEN {number_text_sql(j)} "
            f"WHEN {t} = 'boolean' THEN CASE WHEN {j} = 'true' THEN 'True' ELSE 'False' END END")


def first_truthy_sql(items) -> str:
    """``a or b or ... or last`` over ``(json_text, value, type)`` SQL triples."""
    *head, (_, last, _) = items
    if not head:
        return last
    whens = " ".join(f"WHEN {truthy_sql(j, t)} THEN {v}" for j, v, t in head)
    return f"CASE {whens} ELSE {last} END"
