"""DuckDB reference queries for :mod:`signalmine.queries.updates`."""

from signalmine.queries.counting_sql import TOTALS
from signalmine.queries.shared_sql import COHORT_FILTER

CASE_REGISTER = f"""
    SELECT case_id, min(isr) AS first_isr, max(isr) AS last_isr, count(DISTINCT isr) AS n_reports,
        max(file_quarter) AS last_quarter
    FROM demographics WHERE {COHORT_FILTER} AND isr IS NOT NULL GROUP BY case_id"""

# An incremental quarterly update must match a full recomputation.
UPDATED_TOTALS = TOTALS
