"""Documents that contain benchmark questions, also with other names and numbers.

Texts become templates: numbers, capitalised words and units are replaced by a
placeholder of their type and punctuation is dropped. Windows of a document's
template are joined by hash with those of the benchmark. The values behind the
placeholders of all windows of one alignment are then compared: a question asked
anew replaces each value by one other value throughout, a chance likeness does not.

Both sides are also read in small letters, where no word is a name, so a copy in
capitals or any other case is found wherever it stands.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words in a window, and how many of them must be ordinary words.
WINDOW = 12
LEAST_WORDS = 6
LEAST_WIDTH = 5

# Benchmarks of up to this many windows are sent to all executors (some 50 MB);
# larger ones are joined by shuffling window hashes.
SENT_WINDOWS = 1_000_000

TOKEN = r"[0-9]+(?:[.,][0-9]+)*|[\p{L}\p{M}]+(?:['’][\p{L}\p{M}]+)*"

UNITS = ("mm", "cm", "m", "km", "in", "inch", "inches", "ft", "feet", "foot", "yd", "yards", "mile", "miles",
         "mg", "g", "kg", "lb", "lbs", "oz", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "s", "sec", "seconds", "min", "minutes", "h", "hour", "hours", "day", "days", "week", "weeks", "month",
         "months", "year", "years", "percent", "cent", "cents", "dollar", "dollars", "euro", "euros", "pound", "pounds",
         "mph", "kmh", "watt", "watts", "volt", "volts", "degree", "degrees")


def placeholder(token: Column, before: Column) -> Column:
    """0 for a number, 1 for a capitalised word, 2 for a unit after a number, else the word."""
    return (F.when(token < ":", "0").when(token != F.lower(token), "1")
            .when((before < ":") & token.isin(*UNITS), "2").otherwise(token))


def template(tokens: Column) -> Column:
    """Each token as its placeholder; it looks at most one token back."""
    shifted = F.concat(F.array(F.lit("~")), tokens)
    return F.zip_with(tokens, F.slice(shifted, 1, F.size(tokens)), placeholder)


def _bound(value: Column, use) -> Column:
    """Compute ``value`` once per row and pass it on; the optimizer would otherwise repeat it at each use."""
    return F.transform(F.array(value), use)[0]


def tokens_of(text: str) -> Column:
    """Words and numbers."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def small(tokens: Column) -> Column:
    """The tokens in small letters."""
    return F.transform(tokens, lambda t: F.lower(t))


def _joined_hashes(codes: Column, width: int) -> Column:
    """At each place the hash of ``width`` codes in a row, made of those of two windows half as wide."""
    if width == 1:
        return codes
    half = (width + 1) // 2
    return _bound(_joined_hashes(codes, half), lambda h: F.zip_with(
        h, F.slice(h, width - half + 1, F.size(h)), lambda first, last: F.xxhash64(first, last)))


def window_hashes(tokens: Column, width: int) -> Column:
    """The hash of the template of every ``width`` tokens in a row."""
    codes = lambda raw: F.transform(template(raw), lambda t: F.xxhash64(t))
    hashes = _bound(tokens, lambda raw: _joined_hashes(codes(raw), width))
    # The last places have no whole window.
    return _bound(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """``hash``, ``item``, ``at`` and the ``asked`` tokens of windows with enough ordinary words."""
    asked = F.slice("tokens", F.col("at") + 1, width)
    cased = benchmark.select(F.col(item).alias("item"), tokens_of(text).alias("tokens"))
    ordinary = F.filter(template(F.col("asked")), lambda t: ~t.isin("0", "1", "2"))
    return (cased.union(cased.select("item", small(F.col("tokens")))).distinct()
            .select("item", "tokens", F.posexplode(window_hashes(F.col("tokens"), width)).alias("at", "hash"))
            .select("hash", "item", "at", asked.alias("asked"))
            .filter(F.size(ordinary) >= min(LEAST_WORDS, width // 2)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """One row per document and benchmark item that it holds, as it is or with other values.

    ``windows`` counts the matched windows, ``position`` is the token where the
    item's start falls in the document, and ``changed`` tells whether values
    differ. An item shorter than the window is looked for by a window of its own
    length, but not below LEAST_WIDTH words; shorter items can't be told from
    ordinary prose. Null and empty texts match nothing; rows that share a key are
    judged together.
    """
    sized = benchmark.withColumn("_width", F.least(F.size(tokens_of(item_text)), F.lit(width)))
    # At most one size per number of words up to the window's.
    widths = [r[0] for r in sized.filter(F.col("_width") >= min(LEAST_WIDTH, width)).select("_width").distinct().collect()]
    found = [find_by_windows(docs, sized.filter(F.col("_width") == w), key, text, item, item_text, w)
             for w in sorted(widths) or [width]]
    return reduce(DataFrame.union, found)


def find_by_windows(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str,
                    width: int) -> DataFrame:
    """Items found by windows of one size."""
    asked = benchmark_windows(benchmark, item, item_text, width)
    if asked.count() <= SENT_WINDOWS:
        asked = F.broadcast(asked)
    # First only hashes, over all documents; values only where a window matched.
    either = _bound(tokens_of(text), lambda t: F.array_union(window_hashes(t, width), window_hashes(small(t), width)))
    hit = (docs.select(F.col(key).alias("doc"), F.explode(either).alias("hash"))
           .join(asked.select("hash"), "hash", "left_semi").select(F.col("doc").alias("hit")).distinct())
    near = docs.select(F.col(key).alias("doc"), tokens_of(text).alias("tokens")).join(
        hit, F.col("doc").eqNullSafe(F.col("hit")), "left_semi")
    near = near.select("doc", F.posexplode(F.array("tokens", small(F.col("tokens")))).alias("case", "tokens"))
    found = (near.select("doc", "case", "tokens", F.posexplode(window_hashes(F.col("tokens"), width)).alias("pos", "hash"))
             .join(asked, "hash").withColumn("found", F.slice("tokens", F.col("pos") + 1, width)))
    # Both windows have placeholders in the same places.
    values = F.filter(F.zip_with("asked", "found", lambda a, f: F.struct(a.alias("asked"), f.alias("found"))),
                      lambda v: (v["asked"] < ":") | (v["asked"] != F.lower(v["asked"])) | v["asked"].isin(*UNITS))
    aligned = (found.groupBy("doc", "item", "case", (F.col("pos") - F.col("at")).alias("position"))
               .agg(F.count_distinct("pos").alias("windows"),
                    F.array_distinct(F.flatten(F.collect_set(values))).alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["asked"])))
    changed = F.exists("values", lambda v: v["asked"] != v["found"])
    best = F.max(F.struct("windows", -F.col("position"), changed.alias("changed"))).alias("best")
    return (aligned.filter(consistent).groupBy("doc", "item").agg(best)
            .select(F.col("doc").alias(key), F.col("item").alias(item), "best.windows",
                    (-F.col("best.col2")).cast("long").alias("position"), "best.changed"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
