"""DuckDB reference queries for the streaming jobs in ``features``."""

from faultsieve.plans.shared_sql import codes, time_spent_sql
from faultsieve.plans.time_risk_sql import BUCKET_COUNTS

BUCKET_RATIOS = f"""
    select *, (1 + sum(n1) over near) / (1 + sum(n0 + n1) over near) as ratio
    from ({BUCKET_COUNTS})
    window near as (partition by station order by bucket range between 3 preceding and 2 following)"""

TIME_SPENT_PER_PERIOD = f"""
    select station, trunc(first_time)::bigint as bucket, count(*) as units,
           avg(time_spent) as mean_spent, max(time_spent) as max_spent
    from {time_spent_sql("test_date")} group by all"""

UNSEEN_CODES = f"""
    select col_no, code, count(*) as units, min(id) as least_id,
           col_no not in (select col_no from {codes("train_categorical")}) as new_column
    from {codes("test_categorical")} anti join {codes("train_categorical")} using (col_no, code)
    group by col_no, code"""
