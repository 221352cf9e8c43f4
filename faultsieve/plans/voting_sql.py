"""DuckDB reference queries for the ``voting`` jobs."""

from faultsieve.plans.shared_sql import CONFUSION_COUNTS, LABELS, MCC, cells, votes_sql


def _vote_counts_sql(units_sql: str, predictions_table: str) -> str:
    return f"""(
        select id, response, (count(*) filter (vote = 0))::int as votes_0, (count(*) filter (vote = 1))::int as votes_1
        from {units_sql} left join {votes_sql(predictions_table)} using (id) group by id, response)"""


_BACKTEST_VOTE_COUNTS = _vote_counts_sql(LABELS, "backtest_files")
_BACKTEST_FILE_NAMES = "(select list(distinct file_name) from backtest_files)"

TEMPLATE_VOTE_COUNTS = f"""
    select id, votes_0, votes_1, (votes_1 > votes_0)::int as response
    from {_vote_counts_sql("sample_submission", "submission_files")}"""

MAJORITY_VOTE = f"select id, response from ({TEMPLATE_VOTE_COUNTS})"

SUBMISSION_AUDIT = """
    select *, n_rows = ids and bad_rows + conflicting_ids + stray_ids + missing_ids = 0 as clean
    from (select file_name, count(*) as n_rows, count(distinct id) as ids,
                 count(*) filter (response is null or response not in (0, 1)) as bad_rows,
                 count(distinct id) filter (response = 0) + count(distinct id) filter (response = 1)
                     - count(distinct id) filter (response in (0, 1)) as conflicting_ids,
                 count(distinct id) filter (not listed) as stray_ids,
                 (select count(*) from sample_submission) - count(distinct id) filter (listed) as missing_ids
          from (select *, id in (select id from sample_submission) as listed from submission_files)
          group by file_name)"""

CONTESTED_VOTES = f"""
    select id, len(for_0)::int as votes_0, len(for_1)::int as votes_1, (len(for_1) > len(for_0))::int as winner,
           if(len(for_1) > len(for_0), for_0, for_1) as outvoted
    from (select id, list(file_name order by file_name) filter (vote = 0) as for_0,
                     list(file_name order by file_name) filter (vote = 1) as for_1
          from {votes_sql("submission_files")} group by id having min(vote) != max(vote))"""

VOTER_AGREEMENT = f"""
    with files as (select distinct file_name from submission_files),
    both_votes as (
        select a.file_name as file_a, b.file_name as file_b, a.vote as response, b.vote as prediction
        from {votes_sql("submission_files")} a join {votes_sql("submission_files")} b using (id))
    select file_a, file_b, tp + fp + tn + fn as shared, tp + tn as agreed, tp as both_1, {MCC} as mcc
    from (select file_a, file_b, {CONFUSION_COUNTS}
          from (select a.file_name as file_a, b.file_name as file_b
                from files a join files b on a.file_name < b.file_name)
          left join both_votes using (file_a, file_b) group by file_a, file_b)"""

FILE_SCORES = f"""
    select *, (row_number() over (order by round(mcc, 9) desc, file_name))::int as place
    from (select *, {MCC} as mcc
          from (select file_name, {CONFUSION_COUNTS}
                from (select distinct file_name from backtest_files)
                left join (select *, vote as prediction from {votes_sql("backtest_files")}) using (file_name)
                left join {LABELS} using (id) group by file_name))"""

THRESHOLD_SCORES = f"""
    with trials as (
        select *, unnest(generate_series(1, len({_BACKTEST_FILE_NAMES})))::int as min_votes from {_BACKTEST_VOTE_COUNTS})
    select *, row_number() over (order by round(mcc, 9) desc, min_votes) = 1 as best
    from (select *, {MCC} as mcc
          from (select min_votes, {CONFUSION_COUNTS}
                from (select *, (votes_1 >= min_votes)::int as prediction from trials) group by min_votes))"""

LEAVE_ONE_OUT_SCORES = f"""
    with whole as (
        select {CONFUSION_COUNTS} from (select *, (votes_1 > votes_0)::int as prediction from {_BACKTEST_VOTE_COUNTS})),
    trials as (
        select file_name, response, (votes_1 - votes_0 - coalesce(2 * vote - 1, 0) > 0)::int as prediction
        from (select *, unnest({_BACKTEST_FILE_NAMES}) as file_name from {_BACKTEST_VOTE_COUNTS})
        left join {votes_sql("backtest_files")} using (file_name, id))
    select *, {MCC} as mcc, (select {MCC} from whole) as mcc_all
    from (select file_name, {CONFUSION_COUNTS} from trials group by file_name)"""

VOTE_SCORES_BY_STATION = f"""
    select *, {MCC} as mcc
    from (select station, {CONFUSION_COUNTS}
          from (select id, (votes_1 > votes_0)::int as prediction from {_BACKTEST_VOTE_COUNTS})
          join {cells("train_numeric")} using (id) where is_first group by station)"""
