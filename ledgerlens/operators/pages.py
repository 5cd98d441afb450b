"""Saved UI result pages: company rows, the page actually shown, total-page hints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.amounts import clean_amount_text
from ..functions.html import page_rows
from ..functions.text import utrim
from .listing import AMOUNT_COLUMNS, TEXT_COLUMNS
from .responses import spread

PAGE_SIZE = 10


def extract_html_companies(html_pages: DataFrame) -> DataFrame:
    """Company sightings of saved result pages: table rows and sparse profile-link rows.

    Table cells 2..13 give the first twelve packed columns (amount commas
    removed, blanks null). Link rows carry only the ID (last 13 of the 14
    digits after ``/company/profile/``). ``kind`` is table or link; ``pos``
    numbers the rows of one kind within the page from 0.
    """
    pages = html_pages.dropDuplicates(["run_id", "seq"])
    rows = pages.select("run_id", "seq", "page", "captured_at",
                        F.explode(page_rows(F.col("html"))).alias("r"))
    cells = F.col("r.cells")
    is_table = F.col("r.kind") == "table"

    def cell(i):
        return F.coalesce(F.get(cells, i), F.lit(""))

    cols = {"kind": F.col("r.kind"), "pos": F.col("r.pos")}
    for i, name in enumerate(TEXT_COLUMNS):
        if name == "juristic_id":
            cols[name] = F.when(is_table, cell(2)).otherwise(F.get(cells, 0))
        else:
            cols[name] = F.when(is_table, cell(2 + i)).otherwise(F.lit(""))
    for j, name in enumerate(AMOUNT_COLUMNS):
        cols[name] = F.when(is_table, clean_amount_text(F.get(cells, 9 + j)))
    cols["profile_url"] = F.lit("")
    return rows.withColumns(cols).drop("r")


def _positive_int(text: Column) -> Column:
    t = F.regexp_replace(utrim(text), ",", "")
    v = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return F.when(v >= 1, v)


def resolve_page_numbers(html_pages: DataFrame) -> DataFrame:
    """Which page each UI capture shows, and whether its page signals disagree."""
    fri = _positive_int(F.col("first_row_index"))
    from_index = (F.floor((fri - 1) / PAGE_SIZE) + 1).cast("int")
    active = _positive_int(F.col("active_page"))
    inp = _positive_int(F.col("input_page"))
    pager = _positive_int(F.regexp_extract(F.coalesce(F.col("pager_text"), F.lit("")),
                                           r"^\D*?([0-9][0-9,]*)\s*/", 1))
    signals = F.array(from_index, active, inp, pager)
    return html_pages.select(
        "run_id", "seq",
        F.coalesce(from_index, active, inp, pager).alias("resolved_page"),
        (F.size(F.array_distinct(F.array_compact(signals))) > 1).alias("has_disagreement"))


HINT_NAMES = ("totalPages", "totalPage", "pageCount", "pagesCount")
HINT_PARENTS = ("data", "result", "payload", "meta")


def _hint_paths(depth: int = 2):
    """Candidate field paths in search order: top level, then depth-first under the parents."""
    paths = [(n,) for n in HINT_NAMES]

    def walk(prefix, d):
        for parent in HINT_PARENTS:
            here = prefix + (parent,)
            for n in HINT_NAMES:
                paths.append(here + (n,))
            if d < depth:
                walk(here, d + 1)
    walk((), 1)
    return paths


def total_page_hints(responses: DataFrame, html_pages: DataFrame, list_runs: DataFrame) -> DataFrame:
    """The server's total-page count in each list response and UI capture.

    Bodies: the first positive integer (number or integer text) among the hint
    fields, top level first, then depth-first under data/result/payload/meta to
    depth 2. Pages: the integer after the slash of the pager text. A UI
    capture is flagged when its total differs from the run's latest JSON hint.
    """
    resp = spread(responses.join(list_runs.select("run_id"), "run_id", "left_semi").select("run_id", "seq", "body"))
    resp = resp.select("run_id", "seq", jsonv.parse(F.col("body")).alias("v"))

    def first_hint(paths) -> Column:
        names = F.split(F.lit(" ".join(".".join(path) for path in paths)), " ")
        at = lambda p: F.try_variant_get("v", F.concat(F.lit("$."), p), "variant")
        there = F.filter(names, lambda p: at(p).isNotNull())
        found = F.transform(there, lambda p: F.struct(jsonv.as_int_key(at(p)).alias("hint"), p.alias("src")))
        return F.get(F.filter(found, lambda x: x["hint"] >= 1), 0)

    paths = _hint_paths()
    # Most bodies have their hint at the top; only the others are searched deeper.
    first = F.coalesce(first_hint(paths[:len(HINT_NAMES)]), first_hint(paths[len(HINT_NAMES):]))
    is_object = F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
    # Exploding keeps objects only, and after the bodies were spread: a filter would be moved before that.
    body_hints = (resp.select("run_id", "seq", F.explode(F.when(is_object, F.array(first))).alias("first"))
                      .select("run_id", "seq", F.lit("json").alias("origin"), F.col("first.hint").alias("hint"),
                              F.col("first.src").alias("hint_source")).distinct())
    pager_total = _positive_int(F.regexp_extract(F.coalesce(F.col("pager_text"), F.lit("")),
                                                 r"/\s*([0-9][0-9,]*)", 1))
    ui_hints = html_pages.dropDuplicates(["run_id", "seq"]).select(
        "run_id", "seq", F.lit("ui").alias("origin"), pager_total.alias("hint"),
        F.when(pager_total.isNotNull(), F.lit("pager")).alias("hint_source"))
    latest_json = (body_hints.filter(F.col("hint").isNotNull())
                   .groupBy("run_id").agg(F.max_by("hint", "seq").alias("_latest")))
    ui = (ui_hints.join(latest_json, "run_id", "left")
                  .withColumn("mismatch", F.coalesce(F.col("hint") != F.col("_latest"), F.lit(False)))
                  .drop("_latest"))
    return body_hints.withColumn("mismatch", F.lit(False)).unionByName(ui)
