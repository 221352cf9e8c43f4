"""DuckDB reference queries for the ``features`` jobs."""

from faultsieve.plans.shared_sql import LABELS, cells, codes, time_spent_sql


def _features(split: str) -> str:
    return f"""(
        select * from (
            select id, col_no as feature_no, 'numeric' as block, x from {cells(f"{split}_numeric")}
            union all select id, 240 + station_no, 'presence', 1 from {cells(f"{split}_numeric")} where is_first
            union all select id, 278 + col_no, 'categorical', code from {codes(f"{split}_categorical")}
            union all select id, 1179 + station_no, 'time', time_spent from {time_spent_sql(f"{split}_date")})
        where id in (select id from {split}_numeric))"""


TRAINING_FEATURES = f"select id, feature_no, block, x, response from {_features('train')} join {LABELS} using (id)"

SCORING_FEATURES = f"select id, feature_no, block, x from {_features('test')}"

SPARSE_ROWS = f"""
    select id, response, 1219 as width, coalesce(indexes, []) as indexes, coalesce(xs, []) as xs
    from {LABELS} left join (
        select id, list(feature_no order by feature_no) as indexes, list(x order by feature_no) as xs
        from {_features("train")} group by id) using (id)"""

PRESENCE_BY_FIRST_COLUMN = (
    f"select id, station, station_no from {cells('train_numeric')} where is_first"
)

PRESENCE_BY_ANY_COLUMN = (
    f"select distinct id, station, station_no from {cells('train_numeric')}"
)

TIME_SPENT = (
    f"select id, station, station_no, time_spent from {time_spent_sql('train_date')}"
)

TIME_SPENT_ALL_COLUMNS = f"select id, station, station_no, time_spent from {time_spent_sql('train_date', 'true')}"

VISIT_TIMELINE = f"""
    select id, station, (row_number() over visits)::int as visit_no, first_time, last_time, time_spent,
           first_time - lag(last_time) over visits as waited
    from {time_spent_sql("train_date", "true")}
    window visits as (partition by id order by first_time, station_no)"""
