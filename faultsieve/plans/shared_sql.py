"""Subqueries shared by the DuckDB reference queries. The SQL favours ease of verification over performance."""


def catalog_sql(table: str) -> str:
    """Return SQL for a wide table's sensor columns with ``col_no``, ``station``, ``station_no``, ``is_first`` and ``is_last``."""
    return f"""(
        select *,
               (dense_rank() over (order by length(station), station) - 1)::int as station_no,
               col_no = min(col_no) over (partition by station) as is_first,
               col_no = max(col_no) over (partition by station) as is_last
        from (select name as column_name, regexp_replace(name, '_[^_]*$', '') as station,
                     (row_number() over (order by cid) - 1)::int as col_no
              from pragma_table_info('{table}') where name not in ('id', 'response')))"""


def cells(table: str) -> str:
    """Return SQL that unpivots a wide table to one row per non-null value ``x``, with its unit and column metadata."""
    return f"""(
        select * from (unpivot {table} on columns('^l[0-9]') into name column_name value x)
        join {catalog_sql(table)} using (column_name))"""


def codes(table: str) -> str:
    return f"(select distinct id, col_no, code from {table} where code is not null)"


def time_spent_sql(table: str, condition: str = "not is_last") -> str:
    """Return SQL for the dwell time per unit and station, using only the columns that match ``condition``."""
    return f"""(
        select id, station, station_no, min(x) as first_time, max(x) as last_time, max(x) - min(x) as time_spent
        from {cells(table)} where {condition} group by all)"""


def votes_sql(table: str) -> str:
    return f"(select file_name, id, min(response) as vote from {table} where response in (0, 1) group by all)"


LABELS = "(select id, response from train_numeric)"

CONFUSION_COUNTS = """
    count(*) filter (response = 1 and prediction = 1) as tp, count(*) filter (response = 0 and prediction = 1) as fp,
    count(*) filter (response = 0 and prediction = 0) as tn, count(*) filter (response = 1 and prediction = 0) as fn"""

MCC = """coalesce((tp::hugeint * tn - fp::hugeint * fn)
    / nullif(sqrt((tp + fp)::hugeint * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CSV_FIELDS = "list_transform(string_split(line_text, ','), lambda field: trim(field, ' ' || chr(13)))"

CSV_LINES_WITH_REJECT_REASON = f"""(
    select *,
           case when line_text is null or parts = [''] then 'blank'
                when len(parts) != 242 then 'width'
                when not regexp_full_match(parts[1], '[0-9]{{1,18}}') then 'id'
                when parts[242] not in ('0', '1') then 'response'
                when len(list_filter(parts[2:241], lambda field: field != '' and not coalesce(
                    regexp_full_match(field, '{_NUMBER_PATTERN}') and isfinite(try_cast(field as double)), false))) > 0
                then 'reading' end as reason
    from (select *, {CSV_FIELDS} as parts from csv_lines where line_no != 1))"""

VALID_CSV_LINES = f"""(
    select *, try_cast(parts[1] as bigint) as id, try_cast(parts[242] as int) as response,
           list_filter(try_cast(parts[2:241] as double[]), lambda x: x is not null) as readings
    from {CSV_LINES_WITH_REJECT_REASON} where reason is null)"""

LATEST_CSV_LINES = f"""(
    select *, count(*) over (partition by id) as versions from {VALID_CSV_LINES}
    qualify row_number() over (partition by id order by exported_at desc, line_id desc) = 1)"""

ARCHIVE_UNITS = f"""(
    with split as (
        select line_no, list_filter(regexp_split_to_array(split_part(line_text, '#', 1), '[ \\t]'),
                                    lambda word: word != '') as words
        from svm_lines),
    parsed as (
        select *, list_transform(words[2:], lambda word: try_cast(split_part(word, ':', 1) as int)) as indexes,
                  list_transform(words[2:], lambda word: try_cast(split_part(word, ':', 2) as double)) as readings
        from split where words[1] in ('0', '1'))
    select line_no, try_cast(words[1] as int) as response, indexes, readings
    from parsed
    where len(list_filter(words[2:], lambda word, i: regexp_full_match(word, '[0-9]+:{_NUMBER_PATTERN}')
        and isfinite(readings[i]) and indexes[i] between 1 and 240 and (i = 1 or indexes[i] > indexes[i - 1])
    )) = len(indexes))"""
