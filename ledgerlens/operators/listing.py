"""Company-list ingestion: from landed list responses and UI pages to sightings.

A *sighting* is one company row as a collector saw it: one object of a list
API body, or one row (or profile link) of a saved UI result page. Sightings
carry their arrival order (``seq``) and position (``pos``) because every
"first wins" rule downstream is defined on that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.amounts import AMOUNT_TYPE, amount_from_stage_sql, amount_text_stage_sql, clean_amount_j
from ..functions.ranking import number_rows
from ..functions.text import utrim, utrim_sql
from .responses import spread

# Keys that may hold the record array of a list body, in the order searched.
RECORD_ARRAY_KEYS = ("items", "results", "content", "contents", "rows", "data")

# Raw field of a list record behind each amount column.
AMOUNT_FIELDS = (
    ("capAmt", "registered_capital_baht"),
    ("totalIncome", "total_revenue_baht"),
    ("netProfit", "net_profit_baht"),
    ("totalAsset", "total_assets_baht"),
    ("totalEquity", "shareholders_equity_baht"),
)

TEXT_COLUMNS = ("juristic_id", "company_name", "juristic_type", "status",
                "business_type_code", "business_type_name", "province")
AMOUNT_COLUMNS = tuple(c for _, c in AMOUNT_FIELDS)

# The packed export columns, in file order (the misspelt lineage names are
# part of the export format consumers read).
PACKED_COLUMNS = TEXT_COLUMNS + AMOUNT_COLUMNS + (
    "profile_url", "data_from_page", "data_retreive_at", "data_retrieve_approch")

LINEAGE_COLUMNS = PACKED_COLUMNS[-3:]

# Source ranks: earlier ranks win the per-run dedup.
RANK_UI_TABLE, RANK_UI_LINK, RANK_PASSIVE, RANK_PROBE, RANK_REPLAY = 0, 1, 2, 3, 4
CHANNEL_RANK = {"passive": RANK_PASSIVE, "probe": RANK_PROBE, "replay": RANK_REPLAY}


def _object_at_sql(v: str, path: str) -> str:
    """SQL: whether a variant has an object at a path. The field asked for need not be
    in it; reading it as a map would copy every field."""
    return f"(try_variant_get({v}, '{path}', 'struct<_:variant>') IS NOT NULL)"


def _first_record_array_sql(v: str) -> str:
    """SQL: the record array of a parsed body as ``array<variant>``, or null."""
    paths = ["$", *[f"$.{key}" for key in RECORD_ARRAY_KEYS]]
    whens = " ".join(f"WHEN {_object_at_sql(v, path + '[0]')} THEN try_variant_get({v}, '{path}', 'array<variant>')"
                     for path in paths)
    return f"CASE {whens} END"


PASS_COLUMNS = ("run_id", "seq", "page", "channel", "url", "captured_at")


def explode_list_records(responses: DataFrame, body_col: str = "body",
                         fields: dict | None = None) -> DataFrame:
    """One row per company object of each 200-status JSON list body.

    Output keeps run_id, seq, page, channel, url, captured_at, ``pos`` (index in
    the chosen array, counting dropped non-objects) and ``rec`` (variant).
    ``fields`` (``{name: path}``) are staged as JSON-text columns inside the
    array transform, before the explode: filters on values derived from them
    then read generator outputs instead of re-deriving every field. A record is gone
    through once for all its top-level fields (``top``, null for what is no object).
    """
    fields = fields or {}
    top = ", ".join(f"{key}: variant" for key in dict.fromkeys(p.split(".")[0] for p in fields.values())) or "_: variant"

    def value(path):
        key, _, rest = path.partition(".")
        return f"try_variant_get(r.top.{key}, {jsonv.sql_path(rest)})" if rest else f"r.top.{key}"

    df = spread(responses.filter(F.col("status") == 200).select(*PASS_COLUMNS, body_col)).selectExpr(
        *PASS_COLUMNS, f"try_parse_json({body_col}) AS _v")
    df = df.selectExpr(*PASS_COLUMNS, f"{_first_record_array_sql('_v')} AS _arr")
    read = f"transform(_arr, x -> named_struct('rec', x, 'top', try_variant_get(x, '$', 'struct<{top}>')))"
    staged = ", ".join(["'rec', r.rec", "'_is_object', r.top IS NOT NULL"]
                       + [f"'{n}', to_json({value(p)})" for n, p in fields.items()])
    out = df.selectExpr(*PASS_COLUMNS, f"posexplode(transform({read}, r -> named_struct({staged}))) AS (pos, _r)")
    out = out.filter("_r._is_object")
    return out.selectExpr(*PASS_COLUMNS, "pos", *[f"_r.{c} AS {c}" for c in ["rec", *fields]])


def without_copies(rows: DataFrame) -> DataFrame:
    """Rows taken from list bodies, less those of responses that landed twice.

    Copies are removed here rather than among the responses: what a job needs of
    a body is much smaller than the body, and only that moves.
    """
    return rows.dropDuplicates(["run_id", "seq", "pos"])


def explode_list_payloads(responses: DataFrame) -> DataFrame:
    """Explode list-page bodies into one raw record (JSON text) per company object."""
    return without_copies(explode_list_records(responses).select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"), "page", F.to_json("rec").alias("record")))


# Raw record fields read by the normalization, staged once per record as JSON text.
RAW_FIELDS = {
    "_jpName": "jpName", "_name": "name", "_companyName": "companyName", "_title": "title",
    "_jpNo": "jpNo", "_juristicId": "juristicId", "_id": "id", "_regNo": "regNo",
    "_jpType": "jpType", "_jpTypeCode": "jpTypeCode",
    "_tDesc": "jpType.jpTypeDesc", "_tAbbr": "jpType.jpTypeAbbr", "_tCode": "jpType.jpTypeCode",
    "_statDescIn": "jpStatus.jpStatDesc", "_jpStatDesc": "jpStatDesc", "_jpStatCode": "jpStatCode",
    "_submitObjCode": "submitObjCode", "_setupObjCode": "setupObjCode",
    "_submitObjDesc": "submitObjType.objDesc", "_setupObjDesc": "setupObjType.objDesc",
    "_pvDescIn": "locationProvince.pvDesc", "_pvDesc": "pvDesc",
    **{"_" + raw: raw for raw, _ in AMOUNT_FIELDS},
}

# (output column, fallback chain of staged fields)
TEXT_CHAINS = (
    ("company_name", ("_jpName", "_name", "_companyName", "_title")),
    ("juristic_id", ("_jpNo", "_juristicId", "_id", "_regNo")),
    ("status", ("_statDescIn", "_jpStatDesc", "_jpStatCode")),
    ("business_type_code", ("_submitObjCode", "_setupObjCode")),
    ("business_type_name", ("_submitObjDesc", "_setupObjDesc")),
    ("province", ("_pvDescIn", "_pvDesc")),
)


def _t(n: str) -> Column:
    return F.col(n + jsonv.TYPE_SUFFIX)


def _chain_text_sql(rec: str, names) -> str:
    """SQL: text of the first truthy staged field of a chain (Python ``or``)."""
    return jsonv.first_truthy_sql([(n, jsonv.text_at_sql(n, rec, RAW_FIELDS[n], n + jsonv.TYPE_SUFFIX),
                                    n + jsonv.TYPE_SUFFIX) for n in names])


def normalize_records(recs: DataFrame, base_url: str | None = None) -> DataFrame:
    """Map raw list records of every shape onto the packed company columns.

    ``recs`` has a variant column ``rec``; all other columns pass through.
    Each output is the first truthy value of its alias chain (Python ``or``),
    trimmed after the fallback; missing text is ``""``. ``juristic_type`` reads
    the ``jpType`` object's description, abbreviation or code when it is an
    object, else ``jpType``, ``jpTypeCode``, then ``"7"``. The profile link is
    built only when the chosen ID is a non-blank JSON string. Rows whose name
    and ID are both empty are dropped.

    The projection is built as SQL text and passed to ``selectExpr`` whole.
    """
    missing = [n for n in RAW_FIELDS if n not in recs.columns]
    if missing:
        recs = recs.selectExpr("*", *[f"to_json(try_variant_get(rec, {jsonv.sql_path(RAW_FIELDS[n])})) AS {n}"
                                      for n in missing])
    passthrough = [c for c in recs.columns if c not in RAW_FIELDS]
    t = jsonv.TYPE_SUFFIX
    df = recs.selectExpr(*passthrough, *RAW_FIELDS,
                         *[f"{jsonv.type_sql(n)} AS {n}{t}" for n in RAW_FIELDS])
    df = df.selectExpr("*", *[f"{amount_text_stage_sql('_' + raw, 'rec', raw, '_' + raw + t)} AS _txt_{raw}"
                              for raw, _ in AMOUNT_FIELDS])
    cols = {out: f"coalesce({utrim_sql(_chain_text_sql('rec', chain))}, '')" for out, chain in TEXT_CHAINS}
    type_obj = _chain_text_sql("rec", ("_tDesc", "_tAbbr", "_tCode"))
    type_plain = jsonv.first_truthy_sql([
        ("_jpType", jsonv.text_at_sql("_jpType", "rec", "jpType", "_jpType" + t), "_jpType" + t),
        ("_jpTypeCode", jsonv.text_at_sql("_jpTypeCode", "rec", "jpTypeCode", "_jpTypeCode" + t), "_jpTypeCode" + t),
        ("'\"7\"'", "'7'", "'string'")])
    chosen_type = f"CASE WHEN _jpType{t} = 'object' THEN {type_obj} ELSE {type_plain} END"
    cols["juristic_type"] = f"coalesce({utrim_sql(chosen_type)}, '')"
    for raw, name in AMOUNT_FIELDS:
        cols[name] = amount_from_stage_sql("_" + raw, "_" + raw + t, "_txt_" + raw)
    id_chain = TEXT_CHAINS[1][1]
    cols["_id_is_text"] = jsonv.first_truthy_sql([(n, f"({n}{t} = 'string')", n + t) for n in id_chain])
    df = df.selectExpr(*passthrough, *[f"{expr} AS {name}" for name, expr in cols.items()])
    base = jsonv.sql_str(base_url) if base_url else \
        "regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)', 1)"
    out_cols = [c for c in df.columns if c != "_id_is_text"]
    df = df.selectExpr(*[c for c in out_cols], "CASE WHEN _id_is_text AND juristic_id != '' THEN "
                       f"concat({base}, '/company/profile/', juristic_id) ELSE '' END AS profile_url")
    return df.filter("company_name != '' OR juristic_id != ''")


NORMALIZED_COLUMNS = ("run_id", "seq", "pos") + TEXT_COLUMNS + AMOUNT_COLUMNS + ("profile_url",)


def normalize_companies(responses: DataFrame, base_url: str | None = None) -> DataFrame:
    """Company rows of all 200-status list bodies, in the packed column layout."""
    out = normalize_records(explode_list_records(responses, fields=RAW_FIELDS), base_url)
    return without_copies(out.select(*[F.col(c).cast("int").alias(c) if c == "pos" else F.col(c) for c in NORMALIZED_COLUMNS]))


def clean_amounts(responses: DataFrame) -> DataFrame:
    """Type each list record's raw money fields as decimal(24,4); junk becomes null."""
    names = {"capAmt": "cap_amt", "totalIncome": "total_income", "netProfit": "net_profit",
             "totalAsset": "total_asset", "totalEquity": "total_equity"}
    recs = explode_list_records(responses, fields={"_" + k: k for k in names})
    return without_copies(recs.select(
        "run_id", "seq", F.col("pos").cast("int").alias("pos"),
        *[clean_amount_j(F.col("_" + k), F.col("rec"), k).alias(v) for k, v in names.items()]))


def api_sightings(responses: DataFrame, base_url: str | None = None) -> DataFrame:
    """Normalized API sightings with lineage: every company row of 200-status list bodies.

    Adds source_rank (by channel; null for a channel that ingestion does not
    use), data_from_page, data_retreive_at and data_retrieve_approch
    (api_replay). Rows of responses that landed twice are there twice; see
    ``without_copies``.
    """
    out = normalize_records(explode_list_records(responses, fields=RAW_FIELDS), base_url)
    rank = F.coalesce(*[F.when(F.col("channel") == ch, F.lit(r)) for ch, r in CHANNEL_RANK.items()])
    return out.select(
        "run_id", rank.alias("source_rank"), "channel", "seq", F.col("pos").cast("int").alias("pos"),
        *TEXT_COLUMNS, *AMOUNT_COLUMNS, "profile_url",
        F.col("page").cast("int").alias("data_from_page"),
        F.date_trunc("second", "captured_at").cast("timestamp_ntz").alias("data_retreive_at"),
        F.lit("api_replay").alias("data_retrieve_approch"))


def ui_sightings(html_companies: DataFrame) -> DataFrame:
    """Lineage-stamped UI sightings from ``extract_html_companies`` output (with captured_at)."""
    rank = F.when(F.col("kind") == "table", F.lit(RANK_UI_TABLE)).otherwise(F.lit(RANK_UI_LINK))
    return html_companies.select(
        "run_id", rank.alias("source_rank"), F.lit("ui").alias("channel"), "seq", "pos",
        *TEXT_COLUMNS, *AMOUNT_COLUMNS, "profile_url",
        F.col("page").cast("int").alias("data_from_page"),
        F.date_trunc("second", "captured_at").cast("timestamp_ntz").alias("data_retreive_at"),
        F.lit("navigate_ui").alias("data_retrieve_approch"))


def stamp_lineage(api: DataFrame, ui: DataFrame) -> DataFrame:
    """Both sighting kinds with their lineage columns, one row per input row."""
    cols = ["run_id", "seq", "pos", "juristic_id", "data_from_page", "data_retreive_at",
            "data_retrieve_approch"]
    return api.select(*cols).unionByName(ui.select(*cols))


def union_sources(api: DataFrame, ui: DataFrame, runs: DataFrame, passive_lineage: bool = False) -> DataFrame:
    """Stack UI, passive, probe and replay sightings of each run with a source rank.

    Bag union, nothing deduplicated. UI rows are dropped for runs whose filter
    had to be rebuilt; probe rows count only when the run's filters were
    active; rows of unknown channels don't count. Passive rows carry no lineage
    unless ``passive_lineage`` is set.
    """
    flags = runs.select("run_id", "filter_rebuilt", "filters_active")
    ui_kept = (ui.join(flags, "run_id", "left")
                 .filter(~F.coalesce(F.col("filter_rebuilt"), F.lit(False)))
                 .drop("filter_rebuilt", "filters_active"))
    api_flags = api.filter(F.col("source_rank").isNotNull()).join(flags, "run_id", "left")
    api_kept = api_flags.filter(
        (F.col("source_rank") != RANK_PROBE) | F.coalesce(F.col("filters_active"), F.lit(False))
    ).drop("filter_rebuilt", "filters_active")
    if not passive_lineage:
        stamped = F.col("source_rank") != RANK_PASSIVE
        api_kept = api_kept.withColumns({c: F.when(stamped, F.col(c)) for c in LINEAGE_COLUMNS})
    return ui_kept.unionByName(api_kept, allowMissingColumns=True)


def company_key(df: DataFrame) -> Column:
    """Dedup key: trimmed juristic_id, else trimmed profile_url; null when both are empty."""
    jid = utrim(F.col("juristic_id"))
    url = utrim(F.col("profile_url"))
    return F.when(jid != "", jid).when(url != "", url)


def dedup_companies(sightings: DataFrame) -> DataFrame:
    """Keep the first whole sighting per run and key (source_rank, then seq, then pos).

    A grouped ``min_by(row, order)``: partial aggregation
    runs before the shuffle, and a hot run spreads over its many keys.
    Fields are never merged; the output is idempotent under re-application.
    """
    keyed = sightings.withColumn("key", company_key(sightings)).filter(F.col("key").isNotNull())
    rest = [c for c in keyed.columns if c not in ("run_id", "key", "source_rank", "seq", "pos")]
    order = F.struct("source_rank", "seq", "pos")
    winner = F.min_by(F.struct("source_rank", "seq", "pos", *rest), order)
    return (keyed.groupBy("run_id", "key").agg(winner.alias("_w"))
                 .select("run_id", "key", "_w.*"))


def choose_page_source(api: DataFrame, ui: DataFrame, allow_ui: bool = True,
                       force_ui: bool = False) -> DataFrame:
    """Per run and page, take all rows from one source: forced UI, else API, else UI when allowed."""
    a = api.filter(F.col("source_rank") == RANK_REPLAY).withColumn("source", F.lit("api"))
    u = ui.withColumn("source", F.lit("ui"))
    cols = ["run_id", F.col("data_from_page").alias("page"), "source", "seq", "pos", "juristic_id"]
    a = a.select(*cols)
    u = u.select(*cols)
    a_pages = a.select("run_id", "page").distinct()
    u_pages = u.select("run_id", "page").distinct()
    if force_ui:
        api_part = a.join(u_pages, ["run_id", "page"], "left_anti")
        return u.unionByName(api_part)
    if not allow_ui:
        return a
    ui_part = u.join(a_pages, ["run_id", "page"], "left_anti")
    return a.unionByName(ui_part)


def order_for_export(companies: DataFrame, runs: DataFrame, province_label: str = "จังหวัด") -> DataFrame:
    """Export order per run: province then ID for the province sort, else first sighting.

    Adds ``export_rank`` (1..n within each run). Text compares in code-point
    order with null or empty first.
    """
    sort = runs.select("run_id", (utrim(F.col("sort_label")) == province_label).alias("_by_province"))
    df = companies.join(sort, "run_id", "left").fillna({"_by_province": False})
    df = df.withColumns({
        "_prov": F.when(F.col("_by_province"), F.coalesce(F.col("province"), F.lit(""))),
        "_jid": F.when(F.col("_by_province"), F.coalesce(F.col("juristic_id"), F.lit("")))})
    # Range-partitioned numbering: a run holding a large share of all rows is
    # spread over many tasks instead of one window partition.
    ranked = number_rows(df, ["_prov", "_jid", "source_rank", "seq", "pos", "key"], ["run_id"], "export_rank")
    return ranked.drop("_by_province", "_prov", "_jid")


__all__ = [
    "AMOUNT_TYPE", "PACKED_COLUMNS", "explode_list_payloads", "normalize_companies", "clean_amounts",
    "api_sightings", "ui_sightings", "stamp_lineage", "union_sources", "dedup_companies",
    "choose_page_source", "order_for_export", "company_key",
]
