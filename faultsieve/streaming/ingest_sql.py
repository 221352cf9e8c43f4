"""DuckDB reference queries for the streaming jobs in ``ingest``."""

from faultsieve.plans.shared_sql import ARCHIVE_UNITS, LATEST_CSV_LINES, VALID_CSV_LINES

LINES_PER_DAY = f"""
    select make_timestamp(epoch_us(exported_at))::date as export_day, count(id) as valid_lines,
           count(*) - count(id) as rejected_lines, count(*) filter (response = 1) as failed_lines,
           coalesce(sum(len(readings)), 0)::bigint as readings
    from csv_lines left join (select line_id, id, response, readings from {VALID_CSV_LINES}) using (line_id)
    where line_no != 1 group by export_day"""

LATEST_UNITS = f"""
    select id, line_id, make_timestamp(epoch_us(exported_at)) as exported_at, response,
           len(readings)::int as stored, versions
    from {LATEST_CSV_LINES}"""

ARCHIVE_COLUMN_FILL = f"""
    select col_no, count(*) as stored, count(*) filter (response = 1) as stored_failed, min(x) as low, max(x) as high
    from (select response, unnest(indexes) as col_no, unnest(readings) as x from {ARCHIVE_UNITS}) group by col_no"""
