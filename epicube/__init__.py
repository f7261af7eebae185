"""epicube: indicator analytics on Spark.

Raw extracts (case line lists, death certificates, facility reports) are cleaned,
located on a canonical place hierarchy and rolled into one long fact table; grouped
indicator queries, calendars, result rules, data-quality scores and alerts run on top.

Layout:
    functions/  Column expressions (text folding, date parsing, calendars, ages)
    sources/    Table schemas, readers and writers (snapshots, JSON lines, CSV)
    operators/  Generic DataFrame -> DataFrame operators (matching, measures, windows...)
    plans/      Named jobs over the raw tables, each returning a DataFrame
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
