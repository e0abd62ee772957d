"""Each query with a SQL statement of its result must return exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from tests.conftest import duck, normalized_rows
from wardmart.plans import queries as q
from wardmart.plans import sql_oracles as sql

CASES = {
    "profile_nulls": (q.profile_nulls, sql.PROFILE_NULLS_SQL),
    "profile_categorical": (q.profile_categorical, sql.PROFILE_CATEGORICAL_SQL),
    "profile_dates": (q.profile_dates, sql.PROFILE_DATES_SQL),
    "profile_date_pair": (q.profile_date_pair, sql.PROFILE_DATE_PAIR_SQL),
    "dedup_exact": (q.dedup_exact, sql.DEDUP_EXACT_SQL),
    "assign_admission_ids": (q.assign_admission_ids, sql.ASSIGN_ADMISSION_IDS_SQL),
    "extract_file_profile": (q.extract_file_profile, sql.EXTRACT_FILE_PROFILE_SQL),
    "monthly_admission_series": (q.monthly_admission_series, sql.MONTHLY_ADMISSION_SERIES_SQL),
    "near_duplicate_groups": (q.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
    "late_arrivals": (q.late_arrivals, sql.LATE_ARRIVALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, table_dir, name):
    fn, statement = CASES[name]
    got = fn(spark, table_dir)
    con = duck(table_dir)
    want = con.execute(statement)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    assert normalized_rows(got.collect()) == normalized_rows(want_rows)
