"""DuckDB reference queries for the ``encoding`` jobs."""

from faultsieve.plans.shared_sql import codes

DICTIONARY = f"""
    select col_no, code, row_number() over (order by col_no, code) - 1 as slot, count(*) as units
    from {codes("train_categorical")} group by col_no, code"""

ENCODED_TRAINING_CELLS = f"""
    with dictionary as ({DICTIONARY})
    select id, slot, col_no, (select count(*) from dictionary) as width
    from {codes("train_categorical")} join dictionary using (col_no, code)"""

ENCODED_NEW_UNITS = f"""
    with dictionary as ({DICTIONARY})
    select id, coalesce(list(slot order by slot) filter (slot is not null), []) as slots,
           (count(code) - count(slot))::int as unseen, (select count(*) from dictionary) as width
    from (select distinct * from test_categorical) left join dictionary using (col_no, code)
    group by id"""

EXTENDED_DICTIONARY = f"""
    select col_no, code, row_number() over (order by is_new, col_no, code) - 1 as slot, is_new
    from (select col_no, code, bool_and(from_test) as is_new
          from (select *, false as from_test from {codes("train_categorical")}
                union all select *, true from {codes("test_categorical")})
          group by col_no, code)"""
