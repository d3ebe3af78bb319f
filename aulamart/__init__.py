"""aulamart: a Spark-native warehouse for an education group's sales, student-records,
telephony and budget data.

The package turns raw daily extracts (CRM, telephony, student-information system, ERP,
legacy CRM and budget sheets) into clean current-state tables, conformed dimensions and
facts, and the reports built on them. Every job is a lazy DataFrame plan so Catalyst can
prune columns, push filters into the Parquet scans and pick join strategies.

Layout:
    sources/    raw-table readers with explicit schemas, JSON drops, sheets, sinks
    functions/  column expressions: lenient number, date and pair parsing
    operators/  reusable table operators: merge, windows, joins, nested data, dimensions
    plans/      the pipelines: source loads, dimensions, facts and reports
    streaming/  Structured Streaming form of the call load
"""

__version__ = "0.1.0"
