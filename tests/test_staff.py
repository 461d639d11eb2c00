"""HR reports against their DuckDB statements, on the small and odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from tidewater.plans import staff as hr

CASES = [
    (hr.payroll_subtotals, hr.PAYROLL_SUBTOTALS_SQL),
    (hr.staff_dept_view, hr.STAFF_DEPT_VIEW_SQL),
    (hr.staff_with_manager, hr.STAFF_WITH_MANAGER_SQL),
    (hr.dept_with_staff, hr.DEPT_WITH_STAFF_SQL),
    (hr.staff_with_dept, hr.STAFF_WITH_DEPT_SQL),
    (hr.staff_dept_full_join, hr.STAFF_DEPT_FULL_JOIN_SQL),
    (hr.staff_dept_union_all, hr.STAFF_DEPT_UNION_ALL_SQL),
    (hr.staff_not_in_location, hr.STAFF_NOT_IN_LOCATION_SQL),
    (hr.staff_dept_min_salary, hr.STAFF_DEPT_MIN_SALARY_SQL),
    (hr.staff_constraint_violations, hr.STAFF_CONSTRAINT_VIOLATIONS_SQL),
    (hr.hr_schema_load, hr.HR_SCHEMA_LOAD_SQL),
    (hr.dept_delete_rewrite, hr.DEPT_DELETE_REWRITE_SQL),
    (hr.staff_insert_by_name, hr.STAFF_INSERT_BY_NAME_SQL),
    (hr.staff_salary_row_number, hr.STAFF_SALARY_ROW_NUMBER_SQL),
    (hr.staff_dept_row_number, hr.STAFF_DEPT_ROW_NUMBER_SQL),
    (hr.staff_salary_rank, hr.STAFF_SALARY_RANK_SQL),
    (hr.staff_dept_rank, hr.STAFF_DEPT_RANK_SQL),
    (hr.staff_dept_dense_rank, hr.STAFF_DEPT_DENSE_RANK_SQL),
    (hr.dept_dense_rank_one_dept, hr.DEPT_DENSE_RANK_ONE_DEPT_SQL),
    (hr.staff_dept_salary_tiles, hr.STAFF_DEPT_SALARY_TILES_SQL),
    (hr.staff_dept_and_job_totals, hr.STAFF_DEPT_AND_JOB_TOTALS_SQL),
    (hr.staff_sorted_by_dept_salary, hr.STAFF_SORTED_BY_DEPT_SALARY_SQL),
    (hr.top_salaries, hr.TOP_SALARIES_SQL),
    (hr.top_salary_ranks, hr.TOP_SALARY_RANKS_SQL),
    (hr.staff_management_chain, hr.STAFF_MANAGEMENT_CHAIN_SQL),
    (hr.staff_span_of_control, hr.STAFF_SPAN_OF_CONTROL_SQL),
    (hr.staff_name_string_functions, hr.STAFF_NAME_STRING_FUNCTIONS_SQL),
    (hr.staff_salary_bands, hr.STAFF_SALARY_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_view_reflects_changes_to_its_tables(spark, small_dir):
    view = hr.staff_dept_view(spark, small_dir, view_name="staff_dept_probe")
    before = view.count()
    # Change the staff table the view reads: keep half of the employees.
    spark.read.parquet(f"{small_dir}/staff.parquet").where("employee_id % 2 = 0").createOrReplaceTempView(
        "staff_dept_probe_staff_src"
    )
    after = spark.table("staff_dept_probe").count()
    assert 0 < after < before
