"""vellum: curation and archival of business records and invoice documents on Spark.

The package turns weekly landing extracts into typed, deduplicated tables, checks them
for data-quality failures, validates and files invoice documents against a manifest and
the orders they belong to, and keeps the operational logs (failure log, document index,
audit log) tidy.  Every step is a DataFrame transformation, so Catalyst plans the work and
it scales with the cluster.

Layout:
    functions/  column expressions (strict parsing, trimming, exact money, UTC dates)
    sources/    landing readers, the snapshot warehouse, file listing and moving
    operators/  DataFrame -> DataFrame building blocks (dedupe, merge, checks, documents, ...)
    plans/      named reports and end-to-end jobs over a folder of tables
    streaming/  Structured Streaming forms of the upsert, classification and counting jobs
"""

__version__ = "0.1.0"
