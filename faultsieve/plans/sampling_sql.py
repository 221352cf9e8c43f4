"""DuckDB reference queries for the ``sampling`` jobs that use no randomness."""

STRATIFIED_FOLDS = """
    select id, response, row_number() over class as class_rank, (ntile(3) over class - 1)::int as fold
    from train_numeric window class as (partition by response order by id)"""

FOLD_SIZES = """
    with classes as (
        select count(*) filter (response = 0) as n0, count(*) filter (response = 1) as n1 from train_numeric),
    ratios as (select *, unnest([5, 20]) as passed_per_failed from classes),
    folds as (select *, least(passed_per_failed * n1, n0) as kept, unnest([0, 1, 2]) as fold from ratios),
    own as (select *, (n1 + 2 - fold) // 3 as test_failed, (kept + 2 - fold) // 3 as test_passed from folds),
    topped_up as (
        select *, if(n1 = 0, 0, least(greatest(test_failed * n0 // n1 - test_passed, 0), n0 - kept)) as added from own)
    select passed_per_failed, fold, n1 + kept - test_failed - test_passed as train_units, test_failed, test_passed,
           added, test_failed / nullif(test_failed + test_passed + added, 0) as test_rate
    from topped_up"""
