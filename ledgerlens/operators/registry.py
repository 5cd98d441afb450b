"""The company master: kept up to date from list runs, its history, and peer comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import number_rows
from ..session import written
from .listing import AMOUNT_COLUMNS

# What a list run can tell about a company, besides when.
MASTER_VALUES = ("company_name", "status", "province") + AMOUNT_COLUMNS

PEERS = ("business_type_code", "business_size_code")


def dated_sightings(companies: DataFrame, code_labels: DataFrame) -> DataFrame:
    """List-run companies with a full ID: ``juristic_id``, ``seen_at``, ``run_id`` and the master's values.

    Empty text becomes null. A status given as a code becomes its label; any
    other single character is no status and becomes null.
    """
    labels = code_labels.filter("dimension = 'status'").groupBy("code").agg(F.min("label").alias("_label"))
    rows = companies.filter(F.col("juristic_id").rlike("^[0-9]{13}$")).join(
        labels, F.col("status") == F.col("code"), "left")
    status = F.coalesce(F.col("_label"), F.when(F.length("status") != 1, F.col("status")))
    filled = lambda c: F.when(c != "", c)
    return rows.select(
        "juristic_id", F.col("data_retreive_at").cast("timestamp").alias("seen_at"), "run_id",
        filled(F.col("company_name")).alias("company_name"), filled(status).alias("status"),
        filled(F.col("province")).alias("province"), *AMOUNT_COLUMNS)


def refresh_registry(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """The registry brought up to date with ``dated_sightings``, and what changed.

    Per company the latest sighting counts (of several at one time, that of the
    highest run ID). If it is later than the registry's row, the values it has
    replace the row's; missing ones leave them standing. ``change`` is new,
    updated or unchanged. Refreshing the result once more changes nothing.
    """
    latest = sightings.groupBy("juristic_id").agg(
        F.max_by(F.struct("seen_at", *MASTER_VALUES), F.struct("seen_at", "run_id")).alias("s"))
    old = registry.select("juristic_id", F.struct("updated_at", *MASTER_VALUES).alias("r"))
    both = old.join(latest, "juristic_id", "full")
    new = F.col("r").isNull()
    later = new | F.coalesce(F.col("s.seen_at") > F.col("r.updated_at"), F.lit(False))
    values = {c: F.when(later, F.coalesce(F.col(f"s.{c}"), F.col(f"r.{c}"))).otherwise(F.col(f"r.{c}")) for c in MASTER_VALUES}
    same = F.lit(True)
    for c, value in values.items():
        same = same & value.eqNullSafe(F.col(f"r.{c}"))
    return both.select(
        "juristic_id", *[value.alias(c) for c, value in values.items()],
        F.when(later, F.col("s.seen_at")).otherwise(F.col("r.updated_at")).alias("updated_at"),
        F.when(new, "new").when(same, "unchanged").otherwise("updated").alias("change"))


def build_company_history(sightings: DataFrame) -> DataFrame:
    """Per company the periods in which its values stood, from ``dated_sightings``.

    A missing value leaves the last known one standing. A sighting that changes
    any value begins a new version, which ends where the next begins. Windows are
    per company, so they hold one row per run that saw it.
    """
    at_once = sightings.filter("seen_at is not null").groupBy("juristic_id", "seen_at").agg(
        F.max_by(F.struct(*MASTER_VALUES), "run_id").alias("v"))
    by_time = Window.partitionBy("juristic_id").orderBy("seen_at")
    known = at_once.select("juristic_id", "seen_at", F.struct(
        *[F.last(F.col(f"v.{c}"), ignorenulls=True).over(by_time).alias(c) for c in MASTER_VALUES]).alias("v"))
    begins = F.lag("seen_at").over(by_time).isNull() | ~F.col("v").eqNullSafe(F.lag("v").over(by_time))
    numbered = known.withColumn("_begins", begins).withColumn("version", F.sum(F.col("_begins").cast("int")).over(by_time).cast("int"))
    versions = numbered.groupBy("juristic_id", "version").agg(
        F.min("seen_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"), F.min_by("v", "seen_at").alias("v"))
    ends = F.lead("valid_from").over(Window.partitionBy("juristic_id").orderBy("version"))
    return versions.select("juristic_id", "version", "valid_from", ends.alias("valid_to"), "sightings", "v.*")


def standings(companies: DataFrame, value: str) -> tuple[DataFrame, DataFrame]:
    """Each company's share of peers with a strictly lower ``value``, and each group's exact median.

    Rows are numbered within their group in ranges, so a group of any size is
    spread over tasks. The first number among equal values tells how many peers
    are lower; the middle numbers give the median. Rows without a value are left out.
    """
    rows = companies.filter(F.col(value).isNotNull()).select("juristic_id", *PEERS, F.col(value).alias("value"))
    placed = written(number_rows(rows, ["value", "juristic_id"], PEERS, "place"), "peer_places")
    sizes = placed.groupBy(*PEERS).agg(F.max("place").alias("n"))
    firsts = placed.groupBy(*PEERS, "value").agg(F.min("place").alias("first"))
    ranked = placed.join(firsts, [*PEERS, "value"]).join(sizes, list(PEERS))
    standing = ranked.select("juristic_id", F.when(F.col("n") > 1, (F.col("first") - 1) / (F.col("n") - 1)).alias(f"{value}_standing"))
    middle = (F.col("place") == F.floor((F.col("n") + 1) / 2)) | (F.col("place") == F.floor(F.col("n") / 2) + 1)
    median = (placed.join(sizes, list(PEERS)).filter(middle).groupBy(*PEERS)
              .agg(F.avg(F.col("value").cast("double")).alias(f"{value}_median"), F.max("n").alias(f"{value}_peers")))
    return standing, median


def net_margin(profit: Column, revenue: Column) -> Column:
    """Profit in percent of revenue; null without either or at a revenue of 0."""
    return F.try_divide(profit.cast("double"), revenue.cast("double")) * 100


def benchmark_companies(registry: DataFrame) -> DataFrame:
    """Every company with a revenue among its peers of the same business type and size."""
    companies = registry.filter("total_revenue_baht is not null").select(
        "juristic_id", *PEERS, F.col("total_revenue_baht").alias("revenue"),
        net_margin(F.col("net_profit_baht"), F.col("total_revenue_baht")).alias("margin"))
    revenue, revenue_median = standings(companies, "revenue")
    margin, margin_median = standings(companies, "margin")
    return (companies.join(revenue, "juristic_id").join(margin, "juristic_id", "left")
            .join(revenue_median, list(PEERS)).join(margin_median, list(PEERS), "left")
            .select("juristic_id", F.col("margin").alias("net_margin"), F.col("revenue_peers").alias("peers"),
                    F.col("revenue_median").alias("median_revenue"), F.col("margin_median").alias("median_margin"),
                    "revenue_standing", "margin_standing"))
