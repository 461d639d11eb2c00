"""HR reports over ``staff`` and ``depts``: views, joins, subqueries, ranking, hierarchies.

Department and job groups can be very uneven (one department may hold a third of
the staff), so per-group figures are aggregations joined back rather than windows
that sort a whole group in one task, and global numbering uses range partitions
(see ``tidewater.operators.ranking``).

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import hierarchy, joins, ranking
from tidewater.operators.joins import join_per_key
from tidewater.session import new_run_dir
from tidewater.sinks.layout import publish_version, read_current
from tidewater.sources.lake import read_table


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def _pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rankings by pay need; they keep their rows on disk, so nothing else goes along."""
    return _staff(spark, data_dir).select("employee_id", "department_id", "salary")


def _depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depts")


def _salary_desc() -> list[Column]:
    return [F.col("salary").desc_nulls_last()]


def _by_id() -> list[Column]:
    return [F.col("employee_id").asc()]


# --- views and joins ------------------------------------------------------------------


def staff_dept_view(spark: SparkSession, data_dir: str, view_name: str = "staff_dept") -> DataFrame:
    """Create or replace the named view joining staff to their departments and read it.

    The view is a stored query, so later changes to either table show in the next read.
    """
    s, d = f"{view_name}_staff_src", f"{view_name}_depts_src"
    _staff(spark, data_dir).createOrReplaceTempView(s)
    _depts(spark, data_dir).createOrReplaceTempView(d)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
        SELECT e.employee_id, e.job_id, e.manager_id, d.department_id, d.department_name
        FROM {s} e JOIN {d} d ON e.department_id = d.department_id"""
    )
    return spark.table(view_name)


STAFF_DEPT_VIEW_SQL = """
SELECT e.employee_id, e.job_id, e.manager_id, d.department_id, d.department_name
FROM staff e JOIN depts d ON e.department_id = d.department_id"""


def staff_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee paired with their manager, labelled 'X works for Y'."""
    e = _staff(spark, data_dir).alias("e")
    m = _staff(spark, data_dir).alias("m")
    return e.join(m, F.col("e.manager_id") == F.col("m.employee_id"), "inner").select(
        F.concat(F.col("e.last_name"), F.lit(" works for "), F.col("m.last_name")).alias("label"),
        F.col("e.employee_id").alias("employee_id"),
        F.col("e.last_name").alias("last_name"),
        F.col("e.manager_id").alias("manager_id"),
        F.col("m.last_name").alias("manager_last_name"),
    )


STAFF_WITH_MANAGER_SQL = """
SELECT e.last_name || ' works for ' || m.last_name AS label, e.employee_id, e.last_name, e.manager_id,
       m.last_name AS manager_last_name
FROM staff e JOIN staff m ON e.manager_id = m.employee_id"""


def _dept_staff_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """``depts [how] JOIN staff`` with the department id taken from depts.

    Departments are a small dimension and staff may crowd into one department, so
    the staff rows are joined to a broadcast of the departments instead of being
    shuffled by department (see ``joins.outer_join_small_dimension``).
    """
    d = _depts(spark, data_dir).select("department_id")
    e = _staff(spark, data_dir).select(
        F.col("department_id").alias("staff_department_id"), "employee_id", "last_name"
    )
    joined = joins.outer_join_small_dimension(d, e, "department_id", "staff_department_id", how)
    return joined.select("department_id", "employee_id", "last_name")


def dept_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with its staff, departments without staff kept (left outer join)."""
    return _dept_staff_join(spark, data_dir, "left")


DEPT_WITH_STAFF_SQL = """
SELECT d.department_id, e.employee_id, e.last_name FROM depts d LEFT JOIN staff e ON d.department_id = e.department_id"""


def staff_with_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the department id found in depts, NULL when none (right outer join)."""
    return _dept_staff_join(spark, data_dir, "right")


STAFF_WITH_DEPT_SQL = """
SELECT d.department_id, e.employee_id, e.last_name FROM depts d RIGHT JOIN staff e ON d.department_id = e.department_id"""


def staff_dept_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of departments and staff: matches once, unmatched on either side once."""
    return _dept_staff_join(spark, data_dir, "full")


STAFF_DEPT_FULL_JOIN_SQL = """
SELECT d.department_id, e.employee_id, e.last_name FROM depts d FULL JOIN staff e ON d.department_id = e.department_id"""


def staff_dept_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left and right outer joins concatenated as written, so matches appear twice."""
    left = _dept_staff_join(spark, data_dir, "left").select("department_id", "last_name")
    right = _dept_staff_join(spark, data_dir, "right").select("department_id", "last_name")
    return left.unionByName(right)


STAFF_DEPT_UNION_ALL_SQL = """
SELECT d.department_id, e.last_name FROM depts d LEFT JOIN staff e ON d.department_id = e.department_id
UNION ALL
SELECT d.department_id, e.last_name FROM depts d RIGHT JOIN staff e ON d.department_id = e.department_id"""


def staff_not_in_location(spark: SparkSession, data_dir: str, location_id: int = 1700) -> DataFrame:
    """Employees whose department is NOT IN the departments of one location (SQL NULL rules)."""
    sub = _depts(spark, data_dir).where(F.col("location_id") == location_id)
    kept = joins.not_in(_staff(spark, data_dir), "department_id", sub, "department_id")
    return kept.select("employee_id", "last_name", "department_id")


STAFF_NOT_IN_LOCATION_SQL = """
SELECT employee_id, last_name, department_id FROM staff
WHERE department_id NOT IN (SELECT department_id FROM depts WHERE location_id = 1700)"""


def staff_dept_min_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's lowest salary attached to its employees; NULL departments drop out."""
    staff = _staff(spark, data_dir)
    mins = staff.groupBy("department_id").agg(F.min("salary").alias("min_sal"))
    in_departments = staff.where(F.col("department_id").isNotNull()).select("employee_id", "department_id", "last_name", "salary")
    return join_per_key(in_departments, mins, ["department_id"])


STAFF_DEPT_MIN_SALARY_SQL = """
SELECT e.employee_id, e.department_id, e.last_name, e.salary, a.min_sal
FROM staff e, (SELECT department_id, min(salary) AS min_sal FROM staff GROUP BY department_id) a
WHERE e.department_id = a.department_id"""


# --- constraints and table changes ---------------------------------------------------

#: Declared limits of the staff table: required columns and maximum lengths, in the
#: order that violations are reported.
STAFF_RULES = [
    ("last_name_null", "last_name", "not_null", None),
    ("last_name_too_long", "last_name", "max_len", 25),
    ("email_null", "email", "not_null", None),
    ("email_too_long", "email", "max_len", 25),
    ("hire_date_null", "hire_date", "not_null", None),
    ("job_id_null", "job_id", "not_null", None),
    ("job_id_too_long", "job_id", "max_len", 10),
    ("first_name_too_long", "first_name", "max_len", 20),
    ("phone_number_too_long", "phone_number", "max_len", 20),
]


def violations(df: DataFrame, rules=STAFF_RULES) -> Column:
    """Array of the names of all broken rules, in rule order (empty when none)."""
    checks = []
    for name, col, kind, limit in rules:
        broken = F.col(col).isNull() if kind == "not_null" else F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))
        checks.append(F.when(broken, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def staff_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows breaking a NOT NULL or length rule, with every broken rule."""
    staff = _staff(spark, data_dir)
    return staff.select("employee_id", violations(staff).alias("reasons")).where(F.size("reasons") > 0)


def _rules_sql() -> str:
    parts = []
    for name, col, kind, limit in STAFF_RULES:
        cond = f"{col} IS NULL" if kind == "not_null" else f"coalesce(length({col}) > {limit}, false)"
        parts.append(f"CASE WHEN {cond} THEN '{name}' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


STAFF_CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT employee_id, reasons FROM (SELECT employee_id, {_rules_sql()} AS reasons FROM staff) WHERE len(reasons) > 0"""


def hr_schema_load(spark: SparkSession, data_dir: str, root: str | None = None, namespace: str | None = None) -> DataFrame:
    """Create an HR namespace with typed staff and depts tables and load them.

    depts is loaded whole. Staff rows breaking a rule go to a quarantine table with
    their reasons; the accepted rows are loaded and returned.
    """
    base = root or new_run_dir(spark, "hr_schema")
    ns = namespace or f"hr_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{base}/{ns}.db'")
    staff = _staff(spark, data_dir)
    depts = _depts(spark, data_dir)
    spark.sql(
        f"""CREATE TABLE {ns}.staff (employee_id BIGINT, first_name STRING, last_name STRING, email STRING,
        phone_number STRING, hire_date DATE, job_id STRING, salary INT, commission_pct INT, manager_id BIGINT,
        department_id INT) USING parquet"""
    )
    spark.sql(
        f"""CREATE TABLE {ns}.depts (department_id INT, department_name STRING, manager_id BIGINT, location_id INT)
        USING parquet"""
    )
    spark.sql(f"CREATE TABLE {ns}.staff_rejects (employee_id BIGINT, reasons ARRAY<STRING>) USING parquet")
    checked = staff.withColumn("_reasons", violations(staff))
    depts.select("department_id", "department_name", "manager_id", "location_id").write.insertInto(f"{ns}.depts")
    checked.where(F.size("_reasons") == 0).drop("_reasons").write.insertInto(f"{ns}.staff")
    checked.where(F.size("_reasons") > 0).select("employee_id", "_reasons").write.insertInto(f"{ns}.staff_rejects")
    return spark.table(f"{ns}.staff")


HR_SCHEMA_LOAD_SQL = f"""
SELECT * FROM staff WHERE len({_rules_sql()}) = 0"""


def dept_delete_rewrite(
    spark: SparkSession, data_dir: str, department_id: int = 100, table_root: str | None = None
) -> DataFrame:
    """Delete the departments matching ``department_id = <value>`` without cascading.

    The surviving rows (a NULL predicate survives) are written as a new version of
    the table, which then becomes current; the version being read is never touched.
    """
    root = table_root or new_run_dir(spark, "depts_table")
    if table_root is None:
        publish_version(_depts(spark, data_dir), root)
    current = read_current(spark, root)
    survivors = current.where(~F.coalesce(F.col("department_id") == F.lit(department_id), F.lit(False)))
    publish_version(survivors, root)
    return read_current(spark, root)


DEPT_DELETE_REWRITE_SQL = "SELECT * FROM depts WHERE NOT coalesce(department_id = 100, false)"


STAFF_INSERT_COLUMNS = ["job_id", "salary", "employee_id", "last_name", "email", "hire_date"]


def staff_insert_by_name(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert staff rows into a new empty table through a column list in another order.

    Columns left out of the list get NULL.
    """
    base = root or new_run_dir(spark, "staff_insert")
    table = f"staff_insert_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"""CREATE TABLE {table} (employee_id BIGINT, first_name STRING, last_name STRING, email STRING,
        phone_number STRING, hire_date DATE, job_id STRING, salary INT, commission_pct INT, manager_id BIGINT,
        department_id INT) USING parquet LOCATION '{base}'"""
    )
    src = f"{table}_src"
    _staff(spark, data_dir).createOrReplaceTempView(src)
    cols = ", ".join(STAFF_INSERT_COLUMNS)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {src}")
    return spark.table(table)


STAFF_INSERT_BY_NAME_SQL = """
SELECT employee_id, CAST(NULL AS VARCHAR) AS first_name, last_name, email, CAST(NULL AS VARCHAR) AS phone_number,
       hire_date, job_id, salary, CAST(NULL AS INTEGER) AS commission_pct, CAST(NULL AS BIGINT) AS manager_id,
       CAST(NULL AS INTEGER) AS department_id
FROM staff"""


def insert_checked(rows: DataFrame, base: str) -> tuple[str, str]:
    """Insert rows by column list into a new staff table; returns it and the quarantine table beside it.

    A row that breaks a declared limit never stops the load: it goes to the quarantine table
    with its values and the names of all its broken rules.
    """
    spark = rows.sparkSession
    table = f"staff_{uuid.uuid4().hex[:8]}"
    rejects = f"{table}_rejects"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{base}/rows'")
    spark.sql(f"CREATE TABLE {rejects} ({columns}, reasons ARRAY<STRING>) USING parquet LOCATION '{base}/rejects'")
    checked = rows.withColumn("reasons", violations(rows))
    for target, part in ((table, checked.where(F.size("reasons") == 0).drop("reasons")), (rejects, checked.where(F.size("reasons") > 0))):
        names = ", ".join(sorted(part.columns))
        spark.sql(f"INSERT INTO {target} ({names}) SELECT {names} FROM {{part}}", part=part)
    return table, rejects


def staff_insert_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How many staff rows a checked insert loaded, and how many it put in quarantine."""
    table, rejects = insert_checked(_staff(spark, data_dir), root or new_run_dir(spark, "staff_insert_checked"))
    return spark.sql(
        f"SELECT (SELECT count(*) FROM {table}) AS inserted_rows, (SELECT count(*) FROM {rejects}) AS rejected_rows"
    )


STAFF_INSERT_REJECTS_SQL = f"""
SELECT count(*) FILTER (WHERE len({_rules_sql()}) = 0) AS inserted_rows,
       count(*) FILTER (WHERE len({_rules_sql()}) > 0) AS rejected_rows
FROM staff"""


# --- numbering and ranking ---------------------------------------------------------------


def staff_salary_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees numbered by salary, highest first, employee id breaking ties."""
    numbered = ranking.row_number_global(_pay(spark, data_dir), _salary_desc() + _by_id(), "rw_no")
    return numbered.select("employee_id", "salary", "rw_no")


STAFF_SALARY_ROW_NUMBER_SQL = """
SELECT employee_id, salary, CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS rw_no
FROM staff"""


def staff_dept_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees numbered within each department by salary, highest first."""
    numbered = ranking.row_number_in_groups(_pay(spark, data_dir), ["department_id"], _salary_desc() + _by_id(), "row_num")
    return numbered.select("employee_id", "department_id", "salary", "row_num")


STAFF_DEPT_ROW_NUMBER_SQL = """
SELECT employee_id, department_id, salary,
  CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS row_num
FROM staff"""


def staff_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every employee by salary, highest first, with gaps after ties."""
    ranked = ranking.rank_global(_pay(spark, data_dir), ["salary"], _salary_desc(), _by_id(), "rank_num")
    return ranked.select("employee_id", "salary", "rank_num")


STAFF_SALARY_RANK_SQL = """
SELECT employee_id, salary, CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank_num FROM staff"""


def _salary_order(direction: str) -> list[Column]:
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    # NULL salary counts as lower than every salary.
    return [F.col("salary").asc_nulls_first()] if direction == "asc" else [F.col("salary").desc_nulls_last()]


def staff_dept_rank(spark: SparkSession, data_dir: str, direction: str = "asc") -> DataFrame:
    """Rank within each department by salary, with gaps after ties."""
    ranked = ranking.rank_in_groups(
        _pay(spark, data_dir), ["department_id"], ["salary"], _salary_order(direction), _by_id(), "rank_order"
    )
    return ranked.select("employee_id", "department_id", "salary", "rank_order")


STAFF_DEPT_RANK_SQL = """
SELECT employee_id, department_id, salary,
  CAST(rank() OVER (PARTITION BY department_id ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS rank_order
FROM staff"""


def staff_dept_dense_rank(spark: SparkSession, data_dir: str, direction: str = "asc") -> DataFrame:
    """Dense rank within each department by salary."""
    ranked = ranking.rank_in_groups(
        _pay(spark, data_dir), ["department_id"], ["salary"], _salary_order(direction), _by_id(), "dense_rank_order", dense=True
    )
    return ranked.select("employee_id", "department_id", "salary", "dense_rank_order")


STAFF_DEPT_DENSE_RANK_SQL = """
SELECT employee_id, department_id, salary,
  CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS dense_rank_order
FROM staff"""


def dept_dense_rank_one_dept(spark: SparkSession, data_dir: str, department_id: int = 50) -> DataFrame:
    """Dense ranks by salary within departments, kept for one department.

    A rank within a department depends only on that department's rows, so the
    department filter is applied first and reaches the scan.
    """
    staff = _staff(spark, data_dir).where(F.col("department_id") == department_id)
    ranked = ranking.rank_in_groups(staff, ["department_id"], ["salary"], _salary_order("asc"), _by_id(), "dn", dense=True)
    return ranked.select("employee_id", "salary", "dn")


DEPT_DENSE_RANK_ONE_DEPT_SQL = """
SELECT employee_id, salary, dn FROM (
  SELECT employee_id, salary, department_id,
    CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS dn FROM staff)
WHERE department_id = 50"""


def staff_dept_salary_tiles(spark: SparkSession, data_dir: str, buckets: int = 3) -> DataFrame:
    """Each department cut into salary buckets, larger buckets first."""
    tiled = ranking.ntile_in_groups(_pay(spark, data_dir), ["department_id"], _salary_desc() + _by_id(), buckets, "tile")
    return tiled.select("employee_id", "department_id", "salary", "tile")


STAFF_DEPT_SALARY_TILES_SQL = """
SELECT employee_id, department_id, salary,
  CAST(ntile(3) OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS tile
FROM staff"""


def staff_dept_and_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and job salary totals on every employee row.

    Totals are grouped aggregations (partial on the map side) joined back, so a
    very large department does not sort in one task as a window would.
    """
    staff = _staff(spark, data_dir)
    dept = staff.groupBy("department_id").agg(F.sum("salary").cast("bigint").alias("dept_salary"))
    job = staff.groupBy("job_id").agg(F.sum("salary").cast("bigint").alias("job_salary"))
    paid = staff.select("employee_id", "department_id", "job_id", "salary")
    return join_per_key(join_per_key(paid, dept, ["department_id"]), job, ["job_id"])


STAFF_DEPT_AND_JOB_TOTALS_SQL = """
SELECT employee_id, department_id, job_id, salary,
  CAST(sum(salary) OVER (PARTITION BY department_id) AS BIGINT) AS dept_salary,
  CAST(sum(salary) OVER (PARTITION BY job_id) AS BIGINT) AS job_salary
FROM staff"""


def staff_sorted_by_dept_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees in department order (NULL first), salary descending, with positions."""
    order = [F.col("department_id").asc_nulls_first()] + _salary_desc() + _by_id()
    pos = ranking.global_positions(_pay(spark, data_dir), order, "pos")
    return pos.select("pos", "employee_id", "department_id", "salary")


STAFF_SORTED_BY_DEPT_SALARY_SQL = """
SELECT row_number() OVER (ORDER BY department_id ASC NULLS FIRST, salary DESC NULLS LAST, employee_id) AS pos,
       employee_id, department_id, salary FROM staff"""


def top_salaries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Exactly the ``n`` highest-paid employees (salary known), employee id breaking ties."""
    paid = _staff(spark, data_dir).where(F.col("salary").isNotNull())
    return ranking.top_n(paid, _salary_desc() + _by_id(), n, "pos").select(
        "pos", "employee_id", "first_name", "last_name", "salary"
    )


TOP_SALARIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC, employee_id) AS INTEGER) AS pos, employee_id, first_name, last_name, salary
FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC, employee_id LIMIT 10"""


def top_salary_ranks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Employees whose salary rank is within the top ``n``; ties at the limit are kept."""
    return ranking.top_ranks(_staff(spark, data_dir), "salary", True, n, "emprank").select(
        "employee_id", "first_name", "last_name", "salary", "emprank"
    )


TOP_SALARY_RANKS_SQL = """
SELECT employee_id, first_name, last_name, salary, emprank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS emprank FROM staff)
WHERE emprank <= 10"""


# --- hierarchies ------------------------------------------------------------------------


def staff_management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top manager of every employee, following manager links."""
    chains = hierarchy.chains_to_top(_staff(spark, data_dir), "employee_id", "manager_id")
    return chains.select("employee_id", "level", F.col("top").alias("top_manager_id"))


STAFF_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE s AS (SELECT employee_id AS e, manager_id AS m FROM staff),
ch(e, cur, lvl, path, cyc) AS (
  SELECT e, e, 0, [e], false FROM s
  UNION ALL
  SELECT ch.e, s2.e, ch.lvl + 1, list_append(ch.path, s2.e), list_contains(ch.path, s2.e)
  FROM ch JOIN s s1 ON s1.e = ch.cur JOIN s s2 ON s2.e = s1.m
  WHERE NOT ch.cyc
)
SELECT e AS employee_id,
  CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(lvl) AS INTEGER) END AS level,
  CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, lvl) END AS top_manager_id
FROM ch GROUP BY e"""


def staff_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports and all reports below, for every employee who manages someone."""
    return hierarchy.team_sizes(_staff(spark, data_dir), "employee_id", "manager_id")


STAFF_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE s AS (SELECT employee_id AS e, manager_id AS m FROM staff),
up(e, anc, path) AS (
  SELECT s1.e, s2.e, [s1.e, s2.e] FROM s s1 JOIN s s2 ON s2.e = s1.m
  UNION ALL
  SELECT up.e, s2.e, list_append(up.path, s2.e)
  FROM up JOIN s s1 ON s1.e = up.anc JOIN s s2 ON s2.e = s1.m
  WHERE NOT list_contains(up.path, s2.e)
),
direct AS (SELECT m AS e, count(*) AS direct_reports FROM s WHERE m IN (SELECT e FROM s) GROUP BY m)
SELECT d.e AS employee_id, d.direct_reports,
  (SELECT count(DISTINCT up.e) FROM up WHERE up.anc = d.e AND up.e <> d.e) AS total_reports
FROM direct d"""


# --- column transforms ---------------------------------------------------------------


def staff_name_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring, lower case, concatenation, left trim and replacement of first names."""
    fn = F.col("first_name")
    return _staff(spark, data_dir).select(
        "employee_id",
        "first_name",
        F.substring(fn, 1, 4).alias("new"),
        F.lower(fn).alias("new4"),
        F.concat(fn, F.col("last_name")).alias("new3"),
        F.ltrim(fn).alias("ltr"),
        F.replace(fn, F.lit("a"), F.lit("z")).alias("cnt"),
    )


STAFF_NAME_STRING_FUNCTIONS_SQL = """
SELECT employee_id, first_name, substring(first_name, 1, 4) AS new, lower(first_name) AS new4,
       first_name || last_name AS new3, ltrim(first_name, ' ') AS ltr, replace(first_name, 'a', 'z') AS cnt
FROM staff"""


def staff_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary band per employee: UNDER_PAY below 3000, AVERAGE_PAY 3000 to 4000, HIGH_PAID above."""
    s = F.col("salary")
    band = (
        F.when(s.between(3000, 4000), F.lit("AVERAGE_PAY"))
        .when(s > 4000, F.lit("HIGH_PAID"))
        .when(s < 3000, F.lit("UNDER_PAY"))
    )
    return _staff(spark, data_dir).select("employee_id", "first_name", "salary", band.alias("category_of_salary"))


STAFF_SALARY_BANDS_SQL = """
SELECT employee_id, first_name, salary,
  CASE WHEN salary BETWEEN 3000 AND 4000 THEN 'AVERAGE_PAY' WHEN salary > 4000 THEN 'HIGH_PAID'
       WHEN salary < 3000 THEN 'UNDER_PAY' END AS category_of_salary
FROM staff"""


def payroll_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and payroll per location, department and job, with subtotals and a grand total.

    ``level`` says how many of the three a row is grouped by, so a missing department isn't taken
    for a subtotal. The subtotals add up the finest groups, not the staff rows again.
    """
    places = _depts(spark, data_dir).select(F.col("department_id").alias("_dept"), "location_id")
    staff = _staff(spark, data_dir).groupBy("department_id", "job_id").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("payroll")
    )
    placed = staff.join(places, F.col("department_id") == F.col("_dept"), "left")
    totals = placed.rollup("location_id", "department_id", "job_id").agg(
        F.bit_count(F.grouping_id()).alias("_left_out"), F.sum("headcount").alias("headcount"), F.sum("payroll").alias("payroll")
    )
    level = (3 - F.col("_left_out")).cast("int").alias("level")
    return totals.select(level, "location_id", "department_id", "job_id", "headcount", "payroll")


PAYROLL_SUBTOTALS_SQL = """
SELECT CAST(3 - bit_count(grouping(d.location_id, s.department_id, s.job_id)) AS INTEGER) AS level,
       d.location_id, s.department_id, s.job_id, count(*) AS headcount, CAST(sum(s.salary) AS BIGINT) AS payroll
FROM staff s LEFT JOIN depts d ON s.department_id = d.department_id
GROUP BY ROLLUP (d.location_id, s.department_id, s.job_id)"""
