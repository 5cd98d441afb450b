"""Saved dossier documents (one pretty-printed JSON file per company)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonv

SECTIONS = ("profile", "financial", "committees", "sign_committees", "mergers")

# from_json keeps the document's key order in a map, which the variant type
# does not (it sorts object keys).
_ORDER_SCHEMA = "struct<financial_sections: map<string, string>>"


def read_company_bundles(files: DataFrame) -> DataFrame:
    """One row per saved file; files that are not a JSON object keep an error and null sections."""
    v = jsonv.parse(F.col("content"))
    df = files.select("path", "content", v.alias("_v"))
    ok = jsonv.is_object(F.col("_v"))
    error = (F.when(F.col("_v").isNull(), F.lit("not JSON"))
              .when(~ok, F.lit("root is not an object")))
    keys = F.map_keys(F.from_json("content", _ORDER_SCHEMA)["financial_sections"])
    others = jsonv.get(F.col("_v"), "others", "array<variant>")
    return df.select(
        "path", ok.alias("ok"), error.alias("error"),
        *[F.when(c != "null", c).alias(s) for c, s in zip(
            [F.when(ok, jsonv.json_of(jsonv.get(F.col("_v"), s))) for s in SECTIONS], SECTIONS)],
        F.when(ok, F.coalesce(keys, F.array().cast("array<string>"))).alias("financial_section_keys"),
        F.when(ok, F.coalesce(F.size(others), F.lit(0))).cast("int").alias("others_count"),
        F.when(ok, jsonv.get(F.col("_v"), "source_status", "string")).alias("source_status"))
