"""DataFrame transformations. Each processes all meters at once and writes no output table of its own.

They share a few common schemas:

- records: validated, typed versions of readings, before deduplication to the latest version
- readings: one row per meter_id, usage_date and start_minute, with kwh and read_flag
- daily: one row per meter_id and usage_date, with the exact usage_kwh and its reading_count
- meters: one row per listed meter_id, with the account_id that owns it
- temperatures: one row per meter_id and period_date with a known avg_temp

Only records can have an unbounded number of rows per key. From readings onwards, the date range bounds a meter's row
count, so per-meter windows and collected lists are safe. Groups that span meters, such as an account, a date or an
event, are never collected into a single task: see `joins` and `ordering`.
"""
