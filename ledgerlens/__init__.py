"""ledgerlens: Spark jobs for company-registry and stock-market collection data.

Landed collector output (HTTP responses, saved result pages, saved dossier and
quote documents, trade prints) is decoded, normalized, deduplicated, screened,
summarized and exported with DataFrames and Structured Streaming.

Layout:
    sources/    readers and writers (tables, saved documents, CSV / JSON / reports)
    functions/  column-expression helpers (JSON fallbacks, amounts, text, calendar, crypto)
    operators/  DataFrame-in, DataFrame-out jobs
    plans/      end-to-end jobs that read a data folder and compose operators
    streaming/  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
