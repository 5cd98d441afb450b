"""Response-log jobs: body classification, section routing, traffic facts.

The response log holds every captured HTTP response per run in arrival order
(``seq``). Rows landed twice are exact copies. Jobs filter rows and derive what
they need from the body first, and remove copies of that small result: bodies
are moved only where they are the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonv
from ..functions.text import utrim

# Case-insensitive markers of the anti-bot block page served instead of data.
BLOCK_MARKERS = ("incapsula incident id", "_incapsula_resource")

SNIPPET_BLOCKED = 500
SNIPPET_TEXT = 2000


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per (run_id, seq); landed copies are identical, so any one is exact."""
    return responses.dropDuplicates(["run_id", "seq"])


def spread(responses: DataFrame) -> DataFrame:
    """Responses dealt evenly over tasks, for jobs that read the JSON of many bodies.

    Bodies compress so well that one file can hold most of the work, such as a
    long run's. Moving a body costs far less than reading its records.
    """
    return responses.repartition("run_id", "seq")


def is_blank(body: Column) -> Column:
    return body.isNull() | (utrim(body) == "")


def is_blocked_text(body: Column, markers=BLOCK_MARKERS) -> Column:
    low = F.lower(body)
    hit = None
    for m in markers:
        c = low.contains(m)
        hit = c if hit is None else (hit | c)
    return F.coalesce(hit, F.lit(False))


def is_blocked(body: Column, markers=BLOCK_MARKERS) -> Column:
    """Whether ``body_kind`` is blocked; only bodies with a marker are parsed."""
    return F.coalesce(F.when(is_blocked_text(body, markers), jsonv.parse(body).isNull()), F.lit(False))


def body_kind(body: Column, parsed: Column | None = None, markers=BLOCK_MARKERS) -> Column:
    """empty, blocked, json or text (HTTP status plays no part)."""
    parsed = jsonv.parse(body) if parsed is None else parsed
    return (F.when(is_blank(body), F.lit("empty"))
             .when(parsed.isNull() & is_blocked_text(body, markers), F.lit("blocked"))
             .when(parsed.isNotNull(), F.lit("json"))
             .otherwise(F.lit("text")))


def classify_responses(responses: DataFrame, markers=BLOCK_MARKERS) -> DataFrame:
    """Label each body json, text, empty or blocked and keep a cut-down text for non-JSON."""
    kind = body_kind(F.col("body"), markers=markers)
    return (responses.select("run_id", "seq", "body", kind.alias("kind"))
              .select("run_id", "seq", "kind",
                      F.when(F.col("kind") == "blocked", F.substring("body", 1, SNIPPET_BLOCKED))
                       .when(F.col("kind") == "text", F.substring("body", 1, SNIPPET_TEXT))
                       .alias("snippet"))
              .distinct())


def url_path(url: Column) -> Column:
    """The URL without query string or fragment."""
    return F.regexp_replace(url, r"[?#].*$", "")


# Section routing for dossier runs: the first matching rule wins.
SECTION_RULES = (
    ("/company-profiles/info/", "profile"),
    ("/company-profiles/committee-signs/", "sign_committees"),
    ("/company-profiles/committees/", "committees"),
    ("/company-profiles/mergers/", "mergers"),
)


def route_responses(responses: DataFrame, markers=BLOCK_MARKERS) -> DataFrame:
    """Assign each API response of a dossier run to its bundle section.

    Only ``/api/`` responses with a non-blank, non-blocked body are routed.
    ``fin`` rows get a running ``section_key`` (path after ``/api/v1/fin/``
    less its last segment, ``/`` as ``_``, then the row's running number among
    the run's fin rows). Keeps ``body``, ``channel`` and ``status`` for the
    bundle assembly.
    """
    url = F.col("url")
    body = F.col("body")
    df = unique_responses(responses.filter(url.contains("/api/") & ~is_blank(body) & ~is_blocked(body, markers)))
    section = None
    for needle, name in SECTION_RULES:
        section = (F.when(url.contains(needle), F.lit(name)) if section is None
                   else section.when(url.contains(needle), F.lit(name)))
    lower = F.lower(url)
    section = (section.when(lower.contains("financial") | lower.contains("finance"), F.lit("financial"))
                      .when(url.contains("/api/v1/fin/"), F.lit("fin"))
                      .otherwise(F.lit("others")))
    df = df.withColumn("section", section)
    fin_n = F.row_number().over(
        Window.partitionBy("run_id", F.col("section") == "fin").orderBy("seq"))
    after_fin = F.regexp_extract(url_path(url), r"/api/v1/fin/(.*)$", 1)
    stem = F.regexp_replace(F.regexp_replace(after_fin, r"/[^/]*$", ""), "/", "_")
    jp_type = F.regexp_extract(url_path(url), r"/([^/]+)/([^/]+)/?$", 1)
    jp_no = F.regexp_extract(url_path(url), r"/([^/]+)/([^/]+)/?$", 2)
    has_ids = url_path(url).rlike(r"/[0-9]+/[0-9]+/?$")
    return df.select(
        "run_id", "seq", "section",
        F.when(F.col("section") == "fin", F.concat(stem, F.lit("_"), fin_n.cast("string"))).alias("section_key"),
        F.when(has_ids, jp_type).alias("jp_type"),
        F.when(has_ids, jp_no).alias("jp_no"),
        "channel", "status", "ok", "url", "body", "entity_id", "captured_at")
