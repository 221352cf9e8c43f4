"""DuckDB reference queries for the ``matrices`` jobs."""

from faultsieve.plans.shared_sql import catalog_sql, cells

COLUMN_CATALOG = f"""
    select column_name, kind, split_part(column_name, '_', 1) as line, station, col_no, station_no,
           (count(*) over own)::int as station_columns,
           min(col_no) over own as first_col_no, max(col_no) over own as last_col_no
    from (select 'numeric' as kind, * from {catalog_sql("train_numeric")}
          union all select 'date', * from {catalog_sql("train_date")})
    window own as (partition by kind, station)"""

NUMERIC_CELLS = f"select id, col_no, column_name, station, x as reading, response from {cells('train_numeric')}"

DENSE_ROWS = """
    with readings as (select id, list_value(*columns('^l[0-9]')) as readings from test_numeric),
    times as (select id, list_value(*columns('^l[0-9]')) as times
              from (select id from test_numeric) left join test_date using (id))
    select id, list_transform(readings || times, lambda x: coalesce(x, 0)) as xs,
           len(list_filter(readings || times, lambda x: x is null))::int as filled_in
    from readings join times using (id)"""

MATRIX_TRIPLES = f"""
    select row_no, col_no + 1 as col_no, id, x as reading
    from {cells("train_numeric")}
    join (select id, row_number() over (order by id) as row_no from train_numeric) using (id)"""

SIDE_BY_SIDE_CELLS = f"""
    select id, col_no, column_name, x from {cells("test_numeric")}
    union all
    select id, 240 + col_no, column_name, x from {cells("test_date")} where id in (select id from test_numeric)"""
