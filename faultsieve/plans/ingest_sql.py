"""DuckDB reference queries for the ``ingest`` jobs."""

from faultsieve.plans.shared_sql import (
    ARCHIVE_UNITS,
    CSV_FIELDS,
    CSV_LINES_WITH_REJECT_REASON,
    LABELS,
    LATEST_CSV_LINES,
    VALID_CSV_LINES,
    catalog_sql,
    cells,
)

EXPORTED_CELLS = f"""
    select line_id, column_name, id, try_cast(field as double) as reading, response
    from (select line_id, id, response, unnest(parts[2:241]) as field, unnest(range(240)) as col_no
          from {VALID_CSV_LINES})
    join {catalog_sql("train_numeric")} using (col_no)
    where field != ''"""

EXPORTED_LABELS = f"""
    select line_id, try_cast(parts[1] as bigint) as id, try_cast(parts[242] as int) as response
    from {CSV_LINES_WITH_REJECT_REASON} where reason is null or reason = 'reading'"""

REJECTED_LINES = f"""
    select line_id, file_name, line_no, reason, if(reason = 'blank', 0, len(parts))::int as fields
    from {CSV_LINES_WITH_REJECT_REASON} where reason is not null"""

FILE_AUDIT = f"""
    with expected as (select string_agg(name, ',' order by cid) as header from pragma_table_info('train_numeric')),
    files as (
        select file_name, count(*) filter (line_no != 1) as data_lines,
               coalesce(bool_or(line_no = 1 and strlen(line_text) = length(line_text)
                   and lower(array_to_string({CSV_FIELDS}, ',')) = (select header from expected)), false) as header_ok
        from csv_lines group by file_name)
    select file_name, header_ok, count(id) as valid_lines, data_lines - count(id) as rejected_lines,
           count(*) filter (response = 1) as failed_lines, count(distinct id) as units
    from files left join {VALID_CSV_LINES} using (file_name)
    group by file_name, header_ok, data_lines"""

MERGED_UNITS = f"""
    with newest as (select * from {LATEST_CSV_LINES})
    select id, if(id in (select id from train_numeric), 'updated', 'inserted') as origin, line_id, response,
           len(readings)::int as stored, coalesce(list_sum(list_transform(readings, lambda x: abs(x))), 0) as abs_sum
    from newest
    union all
    select id, 'kept', null, response, count(x)::int, coalesce(sum(abs(x)), 0)
    from {LABELS} left join {cells("train_numeric")} using (id, response)
    where id not in (select id from newest) group by id, response"""

ARCHIVE_ROWS = f"select line_no, response, indexes, readings from {ARCHIVE_UNITS}"
