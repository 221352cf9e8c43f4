"""DuckDB reference queries for the ``exploration`` jobs."""

from faultsieve.plans.shared_sql import (
    ARCHIVE_UNITS,
    LABELS,
    MCC,
    catalog_sql,
    cells,
    codes,
    time_spent_sql,
)

_READINGS = cells("train_numeric")
_TIMES = cells("train_date")
_OVERALL_RATE = "(select nullif(avg(response), 0) from train_numeric)"

TRAINING_VALUES = f"""
    select id, 'numeric' as block, col_no + 1 as col_no, x from {_READINGS}
    union all select id, 'date', col_no + 1, x from {_TIMES}
    union all select id, 'categorical', col_no, code from {codes("train_categorical")}"""

SPARSITY_HISTOGRAMS = f"""
    with units as (select * from {ARCHIVE_UNITS}),
    members as (
        select 'label' as section, response::bigint as bin from units
        union all select 'unit', len(indexes) from units
        union all select 'column', count(line_no)
                  from generate_series(1, 240) every(col_no)
                  left join (select line_no, unnest(indexes) as col_no from units) using (col_no) group by col_no)
    select section, bin, count(*) as n, 100 * count(*) / sum(count(*)) over (partition by section) as pct
    from members group by section, bin"""

SPARSITY_LEVELS = f"""
    select section, sum(n)::bigint as members, count(*) as distinct_levels, list(bin order by bin) as levels
    from ({SPARSITY_HISTOGRAMS}) where section != 'label' group by section"""

CLASS_SUMMARY = f"""
    select response, count(distinct id) as units,
           100 * count(distinct id) / (select count(*) from train_numeric) as pct,
           count(distinct id) filter (x is not null) as dated_units, count(x) as stored_times,
           min(x) as first_time, max(x) as last_time
    from {LABELS} left join {_TIMES} using (id) group by response"""


def _shape_sql(table: str, width: int) -> str:
    values = (
        f"(select code as x from {codes(table)})"
        if table.endswith("categorical")
        else cells(table)
    )
    return f"""
        select '{table}' as matrix, (select count(distinct id) from {table}) as units, {width} as width,
               count(*) as stored, count(*) filter (x = 0) as zeros
        from {values}"""


_SHAPES = " union all ".join(
    _shape_sql(f"{split}_{kind}", width)
    for split in ("train", "test")
    for kind, width in (("numeric", 240), ("date", 128), ("categorical", 900))
)

MATRIX_SHAPES = (
    f"select *, stored / nullif(units * width, 0) as density from ({_SHAPES})"
)

MISALIGNED_UNITS = """
    select * from (
        select 'train' as dataset, id, id in (select id from train_numeric) as in_numeric,
               id in (select id from train_date) as in_date,
               id in (select id from train_categorical) as in_categorical, null::boolean as in_template
        from (select id from train_numeric union select id from train_date union select id from train_categorical)
        union all
        select 'test', id, id in (select id from test_numeric), id in (select id from test_date),
               id in (select id from test_categorical), id in (select id from sample_submission)
        from (select id from test_numeric union select id from test_date union select id from test_categorical
              union select id from sample_submission))
    where not in_numeric or not in_date or not in_template"""

COLUMN_FILL = f"""
    select column_name, count(x) as stored, count(*) filter (x = 0) as zeros, count(distinct x) as distinct_values,
           count(x) / (select nullif(count(*), 0) from train_numeric) as fill_rate
    from {catalog_sql("train_numeric")} left join {_READINGS} using (column_name) group by column_name"""

UNIT_FILL = f"""
    select id, response, (count(*) filter (block = 'numeric'))::int as readings,
           (count(*) filter (block = 'date'))::int as times, (count(*) filter (block = 'categorical'))::int as codes
    from {LABELS} left join ({TRAINING_VALUES}) using (id) group by id, response"""


def _fill(split: str) -> str:
    return " union all ".join(
        f"""select column_name, count(x) as {split}_stored,
                   count(x) / (select nullif(count(*), 0) from {table}) as {split}_fill
            from {catalog_sql(table)} left join {cells(table)} using (column_name) group by column_name"""
        for table in (f"{split}_numeric", f"{split}_date")
    )


FILL_DRIFT = f"""
    select column_name, train_stored, test_stored, train_fill, test_fill,
           case when train_stored + test_stored = 0 then 'empty' when test_stored = 0 then 'train_only'
                when train_stored = 0 then 'test_only' else 'both' end as status
    from ({_fill("train")}) join ({_fill("test")}) using (column_name)"""

STATION_RATES = f"""
    select *, failed / nullif(visited, 0) as failure_rate, failed / nullif(visited, 0) / {_OVERALL_RATE} as lift
    from (select station, count(distinct id) as visited, count(*) filter (is_first) as present,
                 count(distinct id) filter (response = 1) as failed
          from (select distinct station from {catalog_sql("train_numeric")}) left join {_READINGS} using (station)
          group by station)"""

ROUTE_RATES = f"""
    select route, stations, count(*) as units, count(*) filter (response = 1) as failed, avg(response) as failure_rate
    from (select id, response, coalesce(string_agg(station, '>' order by col_no), '') as route,
                 count(station)::int as stations
          from {LABELS} left join (select * from {_READINGS} where is_first) using (id, response) group by id, response)
    group by route, stations"""

CATEGORY_RATES = f"""
    select col_no, code, count(*) as units, count(*) filter (response = 1) as failed,
           avg(response) as failure_rate, avg(response) / {_OVERALL_RATE} as lift
    from {codes("train_categorical")} join {LABELS} using (id) group by col_no, code"""

SENSOR_STATS = f"""
    select column_name, response, count(*) as stored, count(*) / any_value(units) as fill_rate,
           min(x) as low, max(x) as high, avg(x) as mean, stddev_pop(x) as spread
    from {_READINGS} join (select response, count(*) as units from train_numeric group by response) using (response)
    group by column_name, response"""

BEST_THRESHOLDS = f"""
    with readings as (select * from {_READINGS}),
    rules as (
        select column_name, 'above' as direction, x as threshold,
               (sum(response) over above)::bigint as tp, (sum(1 - response) over above)::bigint as fp
        from readings window above as (partition by column_name order by x desc)
        union
        select column_name, 'below', x, (sum(response) over below)::bigint, (sum(1 - response) over below)::bigint
        from readings window below as (partition by column_name order by x))
    select *, {MCC} as mcc
    from (select *, (select count(*) from train_numeric where response = 0) - fp as tn,
                    (select count(*) from train_numeric where response = 1) - tp as fn from rules)
    qualify row_number() over (partition by column_name order by round(mcc, 9) desc, direction, threshold) = 1"""

TIME_SPENT_BY_LABEL = f"""
    select response, count(distinct id) as units, count(time_spent) as stored,
           coalesce(sum(time_spent), 0) / (40 * count(distinct id)) as mean_spent,
           coalesce(max(time_spent), 0) as max_spent
    from {LABELS} left join {time_spent_sql("train_date")} using (id) group by response"""

FAILED_UNIT_VALUES = f"select * from ({TRAINING_VALUES}) where id in (select id from train_numeric where response = 1)"

# Exact results for validating the two approximate jobs.
DISTINCT_VALUES = f"select block, col_no, count(distinct x) as distinct_values from ({TRAINING_VALUES}) group by all"

SORTED_TIMES_SPENT = f"""
    select station, response, list(time_spent order by time_spent) as times
    from {time_spent_sql("train_date")} join {LABELS} using (id) group by station, response"""

SENSOR_CORRELATIONS = f"""
    select a.column_name as column_a, b.column_name as column_b, count(*) as shared,
           case when min(a.x) < max(a.x) and min(b.x) < max(b.x) then corr(a.x, b.x) end as correlation
    from {_READINGS} a join {_READINGS} b on a.id = b.id and a.col_no < b.col_no group by all"""
