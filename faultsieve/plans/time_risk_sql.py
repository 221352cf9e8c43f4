"""DuckDB reference queries for the ``time_risk`` jobs, joining each measurement to its neighbours in time."""

from faultsieve.plans.shared_sql import LABELS, cells


def _time_buckets_sql(table: str) -> str:
    return f"(select id, column_name, station, trunc(x)::bigint as bucket from {cells(table)})"


def _join_neighbours_sql(base_sql: str, neighbours_sql: str, radius: str = "3") -> str:
    """Return SQL that left joins each base row to the neighbours in its time window. Empty buckets yield nulls."""
    return f"""
        (select *, unnest(range(bucket - {radius}, bucket + {radius})) as reached from {base_sql}) own
        left join {neighbours_sql} near on near.station = own.station and near.bucket = own.reached"""


_LABELLED_TIMES = (
    f"(select * from {_time_buckets_sql('train_date')} join {LABELS} using (id))"
)
_LABELLED_VISITS = (
    f"(select distinct id, response, station, bucket from {_LABELLED_TIMES})"
)
_VISITS_PER_CLOSENESS = (
    f"(select *, unnest([1, 3, 10]) as closeness from {_LABELLED_VISITS})"
)
_ALL_VISITS = (
    f"(select distinct id, station, bucket from {_time_buckets_sql('train_date')})"
)
_OCCUPIED_BUCKETS = (
    f"(select distinct station, bucket from {_time_buckets_sql('train_date')})"
)

BUCKET_COUNTS = f"""
    select station, bucket, count(*) filter (response = 0) as n0, count(*) filter (response = 1) as n1
    from {_LABELLED_TIMES} group by station, bucket"""


def _cell_ratios_sql(table: str) -> str:
    return f"""
        with counts as ({BUCKET_COUNTS})
        select *, case when station in (select station from counts) then (1 + n1) / (1 + n1 + n0) end as ratio
        from (select own.id, own.column_name, own.station, own.bucket,
                     coalesce(sum(n0), 0)::bigint as n0, coalesce(sum(n1), 0)::bigint as n1
              from {_join_neighbours_sql(_time_buckets_sql(table), "counts")} group by all)"""


TRAINING_CELL_RATIOS = _cell_ratios_sql("train_date")

NEW_CELL_RATIOS = _cell_ratios_sql("test_date")

LEAVE_ONE_OUT_VISIT_RATIOS = f"""
    select *, (1 + n1) / (1 + n1 + n0) as ratio
    from (select own.id, own.station, own.bucket,
                 count(*) filter (near.response = 0 and near.id != own.id) as n0,
                 count(*) filter (near.response = 1 and near.id != own.id) as n1
          from {_join_neighbours_sql(_ALL_VISITS, _LABELLED_TIMES)} group by all)"""

UNIT_RATES = f"""
    select id, coalesce(n0, 0) as n0, coalesce(n1, 0) as n1, coalesce(n1 / (n0 + n1), 0) as rate
    from {LABELS} left join (
        select own.id, count(*) filter (near.response = 0) as n0, count(*) filter (near.response = 1) as n1
        from {_join_neighbours_sql(_LABELLED_VISITS, _LABELLED_VISITS)} group by own.id) using (id)"""

RATES_BY_LABEL = f"""
    select closeness, response, count(rate) as units, avg(rate) as mean_rate,
           count(rate_others) as units_others, avg(rate_others) as mean_rate_others
    from (select *, unnest([1, 3, 10]) as closeness from {LABELS}) left join (
        select own.id, closeness, avg(near.response) as rate,
               avg(near.response) filter (near.id != own.id) as rate_others
        from {_join_neighbours_sql(_VISITS_PER_CLOSENESS, _LABELLED_VISITS, "closeness")}
        group by all) using (id, closeness)
    group by closeness, response"""

WINDOW_THROUGHPUT = f"""
    select own.station, own.bucket, count(near.id) as cells, count(distinct near.id) as units_estimate
    from {_join_neighbours_sql(_OCCUPIED_BUCKETS, _time_buckets_sql("train_date"))} group by all"""
