"""Report jobs: readable text per company, quote and security, model summaries,
and the end-to-end dossier and security builds that write documents and reports."""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dossier as D
from ..operators import envelopes as E
from ..operators import market as M
from ..operators import reports as RP
from ..functions.text import utrim
from ..operators import responses as R
from ..operators import screen as S
from ..operators.research import call_model
from ..operators.risks import flag_company_risks as flag_risks
from ..session import scratch_path, written
from ..sources import sinks
from ..sources.tables import responses_of_kind
from .dossier import Dossiers
from .common import Landed


class OpenedDossiers(Dossiers):
    """The dossier layer with encrypted envelopes opened by each run's keys."""

    @cached_property
    def dossier_responses(self) -> DataFrame:
        return E.open_bodies(self.responses_of("dossier"), E.rank_keys(self.table("tokens")))


class AllDossiers(OpenedDossiers):
    """Every dossier run, those with sealed responses included, routed once for all jobs on them.

    ``companies`` (``juristic_id``) leaves out the runs of other companies before anything is opened.
    """

    def __init__(self, spark: SparkSession, data_dir: str, companies: DataFrame | None = None):
        super().__init__(spark, data_dir)
        self.companies = companies

    def _with_sealed(self, name: str) -> DataFrame:
        return self.table(name).unionByName(self.table(f"sealed_{name}"))

    @cached_property
    def captures(self) -> DataFrame:
        """Company and latest capture of each run."""
        runs = responses_of_kind(self._with_sealed("responses"), "dossier", self.run_kinds).groupBy("run_id").agg(
            F.first(utrim(F.col("entity_id")), ignorenulls=True).alias("entity_id"), F.max("captured_at").alias("captured_at"))
        if self.companies is None:
            return runs
        return runs.join(self.companies, F.col("entity_id") == F.col("juristic_id"), "left_semi")

    @cached_property
    def dossier_responses(self) -> DataFrame:
        responses = responses_of_kind(self._with_sealed("responses"), "dossier", self.run_kinds)
        if self.companies is not None:
            responses = responses.join(self.captures.select("run_id"), "run_id", "left_semi")
        return E.open_bodies(responses, E.rank_keys(self._with_sealed("tokens")))

    @cached_property
    def routed(self) -> DataFrame:
        return written(R.route_responses(self.dossier_responses), "routed_responses")


def flag_company_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk flags of every company with a good dossier."""
    d = AllDossiers(spark, data_dir)
    good = D.capture_status(d.bundles, d.dossier_responses).filter("status = 'ok'").select("run_id")
    dossiers = d.routed.groupBy("run_id").agg(F.first(utrim(F.col("entity_id")), ignorenulls=True).alias("entity_id"),
                                              F.max("captured_at").alias("captured_at")).join(good, "run_id")
    return flag_risks(dossiers, d.statements, d.filings)


def report_screened_companies(spark: SparkSession, data_dir: str, spec: S.ScreenSpec | None = None) -> DataFrame:
    """The companies of a screen with the figures and report of their latest good dossier."""
    landed = Landed(spark, data_dir)
    ranked = written(S.screen_companies(landed.table("registry"), landed.table("code_labels"), spec or S.default_screen())
                     .select("rank", "juristic_id", "company_name"), "screened_companies")
    d = AllDossiers(spark, data_dir, ranked.select("juristic_id"))
    good = D.capture_status(d.bundles, d.dossier_responses).filter("status = 'ok' and decoded")
    reports = _company_reports(d).select(F.col("key").alias("run_id"), "report")
    return RP.screened_company_reports(ranked, d.captures.join(good.select("run_id"), "run_id"),
                                       D.headline_financials(d.profiles, d.statements, d.bundles), reports)


def _company_reports(d: Dossiers) -> DataFrame:
    return RP.company_reports(d.compact, D.headline_financials(d.profiles, d.statements, d.bundles))


def company_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _company_reports(Dossiers(spark, data_dir))


def _snapshots(spark, data_dir) -> DataFrame:
    return M.market_snapshots_full(M.build_market_snapshots(Landed(spark, data_dir).table("quote_docs")))


def quote_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.quote_reports(_snapshots(spark, data_dir))


def _security_reports(securities: DataFrame) -> DataFrame:
    return RP.security_reports(M.security_profiles(securities), M.top_shareholders(securities, 10),
                               M.recent_corporate_actions(securities, 10), M.trading_history_summary(securities))


def security_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Landed(spark, data_dir)
    return _security_reports(M.assemble_securities(d.responses_of("security")))


SUMMARY_PROMPT = ("Write a short summary of this company for an analyst: what it does, its status, "
                  "its latest revenue and profit and how they changed, and any risk you see. "
                  "Use only the data below.\n")


def summarize_companies(spark: SparkSession, data_dir: str,
                        model_fn: Callable[[str], str] | None = None) -> DataFrame:
    """A model-written summary per dossier run, from its compact document.

    Without a model, or where the model fails or answers nothing, the plain
    company report is the summary; ``source`` says which one was used.
    """
    d = Dossiers(spark, data_dir)
    prompts = d.compact.select("run_id", F.concat(F.lit(SUMMARY_PROMPT), F.to_json(F.struct("*"))).alias("prompt"))
    reports = _company_reports(d).select(F.col("key").alias("run_id"), "juristic_id", "report")
    if model_fn is None:
        return reports.select("run_id", "juristic_id", F.col("report").alias("summary"),
                              F.lit("report").alias("source"), F.lit(None).cast("string").alias("error"))
    answers = call_model(prompts, model_fn, key="run_id")
    used_model = F.col("answer").isNotNull()
    return (reports.join(answers, "run_id", "left")
                   .select("run_id", "juristic_id", F.coalesce("answer", "report").alias("summary"),
                           F.when(used_model, F.lit("model")).otherwise(F.lit("report")).alias("source"),
                           "error"))


def build_company_dossiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From dossier runs' responses (envelopes opened where a key opens them):
    each run's bundle status, compact document and report; the documents are
    written as JSON lines and the reports per key, then read back."""
    d = OpenedDossiers(spark, data_dir)
    status = D.capture_status(d.bundles, d.dossier_responses)
    reports = _company_reports(d).select(F.col("key").alias("run_id"), "report")
    docs = (d.compact.join(status, "run_id", "left").join(reports, "run_id", "left"))
    out = output_dir or scratch_path(spark, "build_company_dossiers")
    docs.write.mode("overwrite").parquet(f"{out}/dossiers")
    table = spark.read.parquet(f"{out}/dossiers")
    sinks.write_json_documents(table.drop("report"), f"{out}/json")
    sinks.write_reports(table.select(F.col("run_id").alias("key"), "report"), f"{out}/reports")
    return table.select("run_id", "juristic_id", "status", "blocked_count", "decoded", "latest_submit_year",
                        F.size("yearly_financials").alias("statement_years"),
                        F.size("submit_history").alias("filings"), "report")


def build_security_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From each security run's six section responses: the security document
    (written as JSON lines) and its readable report (written per key)."""
    d = Landed(spark, data_dir)
    securities = M.assemble_securities(d.responses_of("security"))
    out = output_dir or scratch_path(spark, "build_security_reports")
    securities.write.mode("overwrite").parquet(f"{out}/securities")
    table = spark.read.parquet(f"{out}/securities")
    reports = _security_reports(table)
    sinks.write_json_documents(M.security_profiles(table), f"{out}/json")
    sinks.write_reports(reports.select("key", "report"), f"{out}/reports")
    return sinks.read_reports(spark, f"{out}/reports").join(
        table.select(F.col("run_id").alias("key"), "symbol"), "key")
