"""Data checks on list runs: exported rows against the run's own filter, and
UI against API sightings of the same page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.text import utrim

# Filter list keys of a list request and the registry code column each constrains.
LIST_RULES = (("pvCodeList", "province_code"), ("jpStatusList", "status_code"),
              ("jpTypeList", "juristic_type_code"), ("businessSizeList", "business_size_code"))

# Amount bound prefixes of a list request and the registry amount each constrains.
BOUND_RULES = (("capAmt", "registered_capital_baht"), ("totalIncome", "total_revenue_baht"),
               ("netProfit", "net_profit_baht"), ("totalAsset", "total_assets_baht"))


def run_filters(requests: DataFrame) -> DataFrame:
    """Each run's filter: its latest request body (by seq) that is a JSON object."""
    reqs = requests.dropDuplicates(["run_id", "seq"]).select("run_id", "seq", jsonv.parse(F.col("body")).alias("_v"))
    objs = reqs.filter(jsonv.is_object(F.col("_v"))).select("run_id", "seq", F.col("_v").cast("string").alias("_j"))
    latest = objs.groupBy("run_id").agg(F.max_by("_j", "seq").alias("_j"))
    v = F.col("_f")
    cols = {name: F.coalesce(jsonv.get(v, name, "array<string>"), F.array().cast("array<string>"))
            for name, _ in LIST_RULES}
    for prefix, _ in BOUND_RULES:
        for side in ("Min", "Max"):
            cols[prefix + side] = jsonv.get(v, prefix + side, "decimal(24,4)")
    return latest.select("run_id", jsonv.parse(F.col("_j")).alias("_f")).select(
        "run_id", *[c.alias(n) for n, c in cols.items()])


def verify_export_filter(exported: DataFrame, filters: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per exported (run, key) and each filter rule it breaks.

    ``exported`` holds dedup_companies rows (run_id, key, juristic_id).
    Runs without a filter body impose nothing; rows whose ID is not in the
    registry get the rule ``not_in_registry``.
    """
    reg_cols = [c for _, c in LIST_RULES] + [c for _, c in BOUND_RULES]
    reg = registry.select(F.col("juristic_id").alias("_rid"), *reg_cols, F.lit(True).alias("_in_registry"))
    df = (exported.select("run_id", "key", utrim(F.col("juristic_id")).alias("_jid"))
                  .join(filters, "run_id", "left")
                  .join(reg, F.col("_jid") == F.col("_rid"), "left"))
    checks = [F.struct(F.lit("not_in_registry").alias("rule"), F.col("_in_registry").isNull().alias("bad"))]
    found = F.col("_in_registry").isNotNull()
    for name, code in LIST_RULES:
        listed = F.coalesce(F.size(name), F.lit(0)) > 0
        bad = found & listed & ~F.coalesce(F.array_contains(F.col(name), F.col(code)), F.lit(False))
        checks.append(F.struct(F.lit(name).alias("rule"), bad.alias("bad")))
    for prefix, amount in BOUND_RULES:
        for side, op in (("Min", lambda a, b: a < b), ("Max", lambda a, b: a > b)):
            bound = F.col(prefix + side)
            bad = found & bound.isNotNull() & (F.col(amount).isNull() | F.coalesce(op(F.col(amount), bound),
                                                                                      F.lit(False)))
            checks.append(F.struct(F.lit(prefix + side).alias("rule"), bad.alias("bad")))
    return (df.select("run_id", "key", F.explode(F.filter(F.array(*checks), lambda c: c["bad"])).alias("_c"))
              .select("run_id", "key", F.col("_c.rule").alias("rule")))


COMPARED_TEXT = ("company_name", "province")
COMPARED_AMOUNTS = ("registered_capital_baht", "total_revenue_baht")


def compare_ui_api_rows(api: DataFrame, ui: DataFrame) -> DataFrame:
    """Companies and fields that differ between UI table rows and replay API
    sightings of the same run and page; pages on one side only are skipped."""
    def side(df, tag):
        keyed = df.withColumn("juristic_id", utrim(F.col("juristic_id"))).filter(F.col("juristic_id") != "")
        first = F.min_by(F.struct(*COMPARED_TEXT, *COMPARED_AMOUNTS), F.struct("seq", "pos"))
        return (keyed.groupBy("run_id", F.col("data_from_page").alias("page"), "juristic_id")
                     .agg(first.alias(tag)))
    a = side(api, "api")
    u = side(ui, "ui")
    pages = a.select("run_id", "page").distinct().join(u.select("run_id", "page").distinct(), ["run_id", "page"])
    both = (a.join(pages, ["run_id", "page"], "left_semi")
             .join(u.join(pages, ["run_id", "page"], "left_semi"), ["run_id", "page", "juristic_id"], "full"))
    presence = F.struct(F.lit("presence").alias("field"),
                        F.when(F.col("api").isNull(), F.lit("ui")).when(F.col("ui").isNull(), F.lit("api"))
                         .alias("side"),
                        F.lit(None).cast("string").alias("ui_value"), F.lit(None).cast("string").alias("api_value"))
    diffs = [presence]
    present = F.col("api").isNotNull() & F.col("ui").isNotNull()
    for f in COMPARED_TEXT + COMPARED_AMOUNTS:
        uv, av = F.col("ui." + f), F.col("api." + f)
        if f in COMPARED_TEXT:
            uv, av = utrim(uv), utrim(av)
        differ = present & ~uv.eqNullSafe(av)
        diffs.append(F.struct(F.when(differ, F.lit(f)).alias("field"), F.lit("both").alias("side"),
                              uv.cast("string").alias("ui_value"), av.cast("string").alias("api_value")))
    rows = both.select("run_id", "page", "juristic_id", F.explode(F.array(*diffs)).alias("_d"))
    rows = rows.filter(F.col("_d.field").isNotNull() & ((F.col("_d.field") != "presence") | F.col("_d.side").isNotNull()))
    return rows.select("run_id", F.col("page").cast("int").alias("page"), "juristic_id",
                       F.col("_d.field").alias("field"), F.col("_d.side").alias("side"),
                       F.col("_d.ui_value").alias("ui_value"), F.col("_d.api_value").alias("api_value"))


def collection_coverage(registry: DataFrame, listed_ids: DataFrame, dossier_ids: DataFrame) -> DataFrame:
    """How much of the registry the collectors reached, per province.

    ``listed_ids`` and ``dossier_ids`` hold a ``juristic_id`` column each (any
    number of rows per ID). Per province: registry companies, those seen in
    any list run, those with a dossier run, and both shares in percent.
    """
    listed = listed_ids.select(utrim(F.col("juristic_id")).alias("juristic_id")).distinct() \
                       .withColumn("_listed", F.lit(True))
    dossier = dossier_ids.select(utrim(F.col("juristic_id")).alias("juristic_id")).distinct() \
                         .withColumn("_dossier", F.lit(True))
    df = (registry.select("juristic_id", "province")
                  .join(listed, "juristic_id", "left").join(dossier, "juristic_id", "left"))
    out = df.groupBy("province").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("_listed").isNotNull()).alias("listed"),
        F.count_if(F.col("_dossier").isNotNull()).alias("with_dossier"))
    return out.select("province", "companies", "listed", "with_dossier",
                      F.round(F.col("listed") * 100.0 / F.col("companies"), 2).alias("listed_pct"),
                      F.round(F.col("with_dossier") * 100.0 / F.col("companies"), 2).alias("dossier_pct"))
