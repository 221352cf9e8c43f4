"""DuckDB reference queries for the streaming jobs in ``voting``."""

from faultsieve.plans.voting_sql import FILE_SCORES, TEMPLATE_VOTE_COUNTS

RUNNING_VOTE_COUNTS = TEMPLATE_VOTE_COUNTS

RUNNING_FILE_SCORES = f"select file_name, tp, fp, tn, fn, mcc from ({FILE_SCORES}) where tp + fp + tn + fn > 0"
