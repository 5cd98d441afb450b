"""Company screens over the registry: codes, keyword, facets, ranges, sort and pages.

A screen is what the registry site's filter form expresses: a keyword, four
label lists (province, status, legal type, business size) and minimum /
maximum bounds on four amounts. Labels are resolved to registry codes through
the small ``code_labels`` table; all predicates are plain column comparisons
that Catalyst pushes into the Parquet scan where it can.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import falling, nulls_last, number_rows
from ..functions.text import utrim

PAGE_SIZE = 10
MAX_PAGES = 250_000
DEFAULT_PAGE_CAP = 200

# Registry code column filtered by each label list.
FACET_CODE_COLUMNS = {
    "province": "province_code",
    "status": "status_code",
    "juristic_type": "juristic_type_code",
    "business_size": "business_size_code",
}

# Amount column bounded by each range.
RANGE_COLUMNS = {
    "capital": "registered_capital_baht",
    "revenue": "total_revenue_baht",
    "net_profit": "net_profit_baht",
    "assets": "total_assets_baht",
}

# The site's seven sort labels: (column, descending).
SORT_LABELS = {
    "ชื่อนิติบุคคล": ("company_name", False),
    "ประเภทนิติบุคคล": ("juristic_type", False),
    "ประเภทธุรกิจ": ("business_type_code", False),
    "จังหวัด": ("province", False),
    "ทุนจดทะเบียน": ("registered_capital_baht", True),
    "รายได้รวม": ("total_revenue_baht", True),
    "กำไรสุทธิ": ("net_profit_baht", True),
}

SCREEN_OUTPUT = ("juristic_id", "company_name", "juristic_type", "status", "province",
                 "registered_capital_baht", "total_revenue_baht", "net_profit_baht",
                 "total_assets_baht", "profile_url")


class UnknownProvinceError(ValueError):
    """A province label that has no registry code."""


@dataclass
class ScreenSpec:
    """Keyword, label lists and inclusive amount bounds (baht) of one screen."""
    search_term: str | None = None
    provinces: list = field(default_factory=list)
    statuses: list = field(default_factory=list)
    juristic_types: list = field(default_factory=list)
    business_sizes: list = field(default_factory=list)
    capital: tuple = (None, None)
    revenue: tuple = (None, None)
    net_profit: tuple = (None, None)
    assets: tuple = (None, None)

    def label_pairs(self):
        for dim, labels in (("province", self.provinces), ("status", self.statuses),
                            ("juristic_type", self.juristic_types),
                            ("business_size", self.business_sizes)):
            for label in labels or []:
                yield dim, label

    def bounds(self):
        return {"capital": self.capital, "revenue": self.revenue,
                "net_profit": self.net_profit, "assets": self.assets}


def default_screen() -> ScreenSpec:
    """Active limited and public limited companies with capital from 5 million to
    100 billion baht, revenue of at least 100 million and net profit of at least
    10 million."""
    return ScreenSpec(
        statuses=["ยังดำเนินกิจการอยู่"],
        juristic_types=["บริษัทจำกัด", "บริษัทมหาชนจำกัด"],
        capital=(5_000_000, 100_000_000_000),
        revenue=(100_000_000, None),
        net_profit=(10_000_000, None),
    )


def spec_labels(spark: SparkSession, spec: ScreenSpec) -> DataFrame:
    schema = T.StructType([T.StructField("dimension", T.StringType()),
                           T.StructField("label", T.StringType())])
    return spark.createDataFrame(list(spec.label_pairs()), schema)


def resolve_codes(labels: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Map (dimension, label) pairs to registry codes.

    Labels are trimmed and blanks dropped. Unknown status, type and size
    labels pass through as their own code; an unknown province has a null code
    and ``error`` true. ``code_labels`` is a fixed lookup table, so it is
    broadcast.
    """
    lab = (labels.select("dimension", utrim(F.col("label")).alias("label"))
                 .filter(F.col("label").isNotNull() & (F.col("label") != ""))
                 .distinct())
    table = code_labels.dropDuplicates(["dimension", "label"]).select(
        "dimension", "label", F.col("code").alias("_code"))
    joined = lab.join(F.broadcast(table), ["dimension", "label"], "left")
    province = F.col("dimension") == "province"
    return joined.select(
        "dimension", "label",
        F.when(F.col("_code").isNotNull(), F.col("_code"))
         .when(province, F.lit(None).cast("string"))
         .otherwise(F.col("label")).alias("code"),
        (F.col("_code").isNull() & province).alias("error"))


def _codes_by_dimension(resolved: DataFrame, fail_on_unknown_province: bool = True) -> dict:
    """The resolved codes of a screen spec, per dimension (a spec-sized list)."""
    rows = resolved.collect()
    bad = [r.label for r in rows if r.error]
    if bad and fail_on_unknown_province:
        raise UnknownProvinceError(f"unknown province label(s): {sorted(bad)}")
    out: dict = {}
    for r in rows:
        if r.code is not None:
            out.setdefault(r.dimension, set()).add(r.code)
    return out


def keyword_predicate(keyword: str | None) -> Column | None:
    """Name contains the keyword, or ID or business code equals it (exact code points)."""
    kw = (keyword or "").strip()
    if not kw:
        return None
    # Filters drop rows whose predicate is null, so no null guards are needed
    # and the comparisons stay simple enough to push into the Parquet scan.
    return (F.col("company_name").contains(kw) | (F.col("juristic_id") == kw)
            | (F.col("business_type_code") == kw))


def facet_predicate(codes: dict) -> Column | None:
    pred = None
    for dim, column in FACET_CODE_COLUMNS.items():
        if dim not in codes:
            continue
        c = F.col(column).isin(sorted(codes[dim]))
        pred = c if pred is None else pred & c
    return pred


def range_predicate(bounds: dict) -> Column | None:
    pred = None
    for name, (lo, hi) in bounds.items():
        column = F.col(RANGE_COLUMNS[name])
        for bound, cmp in ((lo, column.__ge__), (hi, column.__le__)):
            if bound is None:
                continue
            c = cmp(F.lit(bound).cast("decimal(24,4)"))
            pred = c if pred is None else pred & c
    return pred


def _apply(df: DataFrame, *preds) -> DataFrame:
    for p in preds:
        if p is not None:
            df = df.filter(p)
    return df


def search_companies(registry: DataFrame, keyword: str | None) -> DataFrame:
    """Registry rows matching a keyword; a blank keyword returns every row."""
    return _apply(registry, keyword_predicate(keyword)).select("juristic_id", "company_name")


def filter_by_facets(registry: DataFrame, code_labels: DataFrame, spec: ScreenSpec) -> DataFrame:
    """Registry IDs whose codes are in every non-empty label list of the spec."""
    spark = registry.sparkSession
    codes = _codes_by_dimension(resolve_codes(spec_labels(spark, spec), code_labels))
    return _apply(registry, facet_predicate(codes)).select("juristic_id")


def filter_by_ranges(registry: DataFrame, spec: ScreenSpec) -> DataFrame:
    """Registry IDs whose amounts satisfy every set bound inclusively (null fails)."""
    return _apply(registry, range_predicate(spec.bounds())).select("juristic_id")


def screen_matches(registry: DataFrame, code_labels: DataFrame, spec: ScreenSpec) -> DataFrame:
    """Registry rows passing keyword, facets and ranges. Unknown provinces raise;
    other unknown labels match nothing."""
    spark = registry.sparkSession
    resolved = resolve_codes(spec_labels(spark, spec), code_labels)
    # An unknown label keeps its list in force but stands for no code, even if it looks like one.
    known = resolved.join(code_labels.select("dimension", "label").distinct(), ["dimension", "label"], "left_semi")
    found = _codes_by_dimension(known)
    codes = {dim: found.get(dim, set()) for dim in _codes_by_dimension(resolved)}
    return _apply(registry, keyword_predicate(spec.search_term), facet_predicate(codes),
                  range_predicate(spec.bounds()))


def screen_companies(registry: DataFrame, code_labels: DataFrame, spec: ScreenSpec) -> DataFrame:
    """Matching companies ranked by province, then ID (code points, nulls first)."""
    hits = screen_matches(registry, code_labels, spec).select(*SCREEN_OUTPUT)
    ranked = number_rows(hits, ["province", "juristic_id"])
    return ranked.select("rank", *SCREEN_OUTPUT)


def screen_result_size(registry: DataFrame, code_labels: DataFrame, spec: ScreenSpec) -> DataFrame:
    """Number of matching companies and of the ten-row pages they fill."""
    n = screen_matches(registry, code_labels, spec).agg(F.count(F.lit(1)).alias("matches"))
    return n.select("matches", F.ceil(F.col("matches") / PAGE_SIZE).cast("bigint").alias("total_pages"))


def sort_order(sort_label: str | None) -> list:
    """Order columns for a sort label; the ID breaks ties, nulls go last."""
    spec = SORT_LABELS.get((sort_label or "").strip())
    order = []
    if spec:
        column, desc = spec
        order += falling(column) if desc else nulls_last(column)
    return order + nulls_last("juristic_id")


def sort_companies(registry: DataFrame, sort_label: str | None) -> DataFrame:
    """Every registry row with its rank under one of the seven sort labels."""
    return number_rows(registry, sort_order(sort_label)).select("rank", "juristic_id")


def last_page_wanted(pages: int, cap: int = DEFAULT_PAGE_CAP) -> int:
    if pages > 0:
        return pages
    if pages == -1:
        return min(MAX_PAGES, max(2, cap))
    raise ValueError(f"pages must be positive or -1, got {pages}")


def paginate_companies(registry: DataFrame, sort_label: str | None, pages: int = -1,
                       cap: int = DEFAULT_PAGE_CAP, resume_from: int = 1) -> DataFrame:
    """Ten-row pages of the sorted registry, limited to the pages a request asks for.

    The end page is lowered to the number of non-empty pages by construction
    (pages past the data hold no rows). Resuming at N returns page 1 and pages
    N through the end.
    """
    end = last_page_wanted(pages, cap)
    slim = registry.select("juristic_id", *{c for c, _ in SORT_LABELS.values()})
    order = sort_order(sort_label)
    ranked = number_rows(slim, order)
    page = F.ceil(F.col("rank") / PAGE_SIZE).cast("int")
    out = ranked.select(page.alias("page"), "rank", "juristic_id").filter(F.col("page") <= end)
    if resume_from and resume_from > 1:
        out = out.filter((F.col("page") == 1) | (F.col("page") >= resume_from))
    return out


def top_revenue_ids(registry: DataFrame, n: int = 100) -> DataFrame:
    """IDs of the n highest-revenue companies (ties by ID); a distributed top-k."""
    return (registry.orderBy(F.col("total_revenue_baht").desc_nulls_last(),
                             F.col("juristic_id").asc())
                    .limit(n).select("juristic_id"))


def total_pages(matches: int) -> int:
    return math.ceil(matches / PAGE_SIZE)
