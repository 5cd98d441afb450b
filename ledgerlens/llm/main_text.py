"""Main text of web pages by the style trees of their sites.

All pages of a host are merged into one tree of places (tags and classes from
the root). A place's importance is the entropy, over the host's pages, of what it
holds: of its text and of its markup. A menu or notice that all pages repeat has
an importance near 0; the article differs from page to page. Of an unimportant
place only what many pages repeat is removed, so a page keeps text of its own. In a
marked article that is a notice or advert among its paragraphs; where it would be more
than a small part, the article itself was published several times and stays whole. Branches that say what they are (navigation, adverts, forms, comments) are
removed whatever their importance, and where a page marks its article, only that
counts.

Statistics are combined per host and place before rows move, so a host may have
any number of pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.html_blocks import Block, Page, read_page
from ledgerlens.session import ship_package

# Places are judged where at least this many different pages of a host have them.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.3

# Largest part of a marked article that may be repeats.
MOST_REPEATED = 0.25

# The pages of one host are spread over this many parts when they meet its tree.
HOST_PARTS = 64

# Elements that hold the article; their class often tells of the page, such as "has-sidebar".
HOLDERS = frozenset("html body main article".split())

NOISE_TAGS = frozenset("nav footer aside form button select textarea dialog menu".split())

# Words in class, id or role that mark a branch as no part of an article.
NOISE_WORDS = frozenset((
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice notification popup promo promotion related respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget").split())


def is_noise(block: Block) -> bool:
    inside = False
    for e in block.elements:
        if e.tag in NOISE_TAGS or e.tag not in HOLDERS and e.words & NOISE_WORDS or e.tag == "header" and not inside:
            return True
        inside = inside or e.tag in ("article", "main")
    return False


def candidate_blocks(page: Page) -> list[Block]:
    """Blocks that may be main text, from the marked article where there is one."""
    blocks = [b for b in page.blocks if not is_noise(b)]
    for tag in ("article", "main"):
        marked = [b for b in blocks if any(e.tag == tag for e in b.elements)]
        if marked:
            return marked
    return blocks


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def code(*parts: str) -> int:
    """A 64-bit hash."""
    return int.from_bytes(blake2b("\n".join(parts).encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def places(blocks: list[Block]) -> dict[str, list[Block]]:
    """Blocks by place."""
    found: dict[str, list[Block]] = {}
    for b in blocks:
        found.setdefault(b.path, []).append(b)
    return found


def content_code(place: str, found: list[Block]) -> int:
    return code(place, *[b.text for b in found])


def without_repeats(blocks: list[Block], repeated: set[int]) -> list[Block]:
    """Blocks less the places whose content is ``repeated``."""
    dropped = {path for path, found in places(blocks).items() if content_code(path, found) in repeated} if repeated else set()
    own = [b for b in blocks if b.path not in dropped]
    size = lambda some: sum(len(b.text) for b in some)
    marked = any(e.tag in ("article", "main") for b in blocks[:1] for e in b.elements)
    return blocks if marked and size(own) < (1 - MOST_REPEATED) * size(blocks) else own


def repeated_contents(pages: DataFrame) -> DataFrame:
    """Per ``host``, the codes of ``contents`` that many of its pages repeat in unimportant places.

    ``pages`` has ``host`` and ``html``.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                blocks = candidate_blocks(read_page(html))
                whole = code(*[b.text for b in blocks])
                rows += [(host, code(path), whole, content_code(path, found), code(*[b.shape for b in found]))
                         for path, found in places(blocks).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.string()] + [pa.int64()] * 4)],
                names=["host", "place", "page", "content", "style"])

    # Only hashes leave the task; copies of a page count once.
    found = pages.mapInArrow(run, "host string, place long, page long, content long, style long").distinct()

    def alike(feature: str) -> DataFrame:
        return found.groupBy("host", "place", feature).agg(F.count("*").alias("n"))

    def importance(feature: str) -> DataFrame:
        """1 where all pages differ in the feature, 0 where all agree."""
        pages_with = F.sum("n")
        entropy = 1 - F.sum(F.col("n") * F.log("n")) / (pages_with * F.log(pages_with))
        return (alike(feature).groupBy("host", "place").agg(pages_with.alias("pages"), entropy.alias(feature))
                .filter(F.col("pages") >= LEAST_PAGES))

    low = importance("content").join(importance("style").drop("pages"), ["host", "place"]).filter(
        F.greatest("content", "style") < LEAST_IMPORTANCE)
    # The entropy is the mean of what each content tells; one that tells little by itself is a repeat.
    repeats = alike("content").join(low.select("host", "place", "pages"), ["host", "place"]).filter(
        F.log("n") > (1 - LEAST_IMPORTANCE) * F.log("pages"))
    return repeats.groupBy("host").agg(F.collect_set("content").alias("contents"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the html by default), ``text`` and ``n_chars`` of each page.

    White space within a block becomes one space; blocks are joined by line
    feeds in page order. Pages without html or main text have an empty text.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in (pages.columns if keep is None else keep) if c not in (html, "text", "n_chars")]
    part = F.pmod(F.xxhash64(url, html), F.lit(HOST_PARTS)).cast("int")
    rows = pages.select(F.struct(*keep).alias("row"), host_of(F.col(url)).alias("host"), F.col(html).alias("html"),
                        part.alias("part"))
    repeats = repeated_contents(rows.select("host", "html")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    rows = rows.join(repeats, ["host", "part"], "left").select("row", "html", "contents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, contents in zip(batch.column("html").to_pylist(), batch.column("contents").to_pylist()):
                blocks = without_repeats(candidate_blocks(read_page(page)), set(contents or ()))
                texts.append("\n".join(b.text for b in blocks))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["row", "text", "n_chars"])

    schema = rows.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(run, schema).select("row.*", "text", "n_chars")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id", "url"])
