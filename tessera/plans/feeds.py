"""Jobs over the landed change feed (``feed_lines``) and legacy extract (``extract_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import history, loads, maintenance, merge, protect, reconcile
from tessera.operators.entity import linked_groups
from tessera.operators.pii import normalized_email, normalized_ssn
from tessera.operators.pseudonyms import Pseudonyms
from tessera.plans import change_merge, protection
from tessera.sources import extract, feed
from tessera.sources.files import read_json
from tessera.sources.tables import load_table
from tessera.workspace import materialize, new_folder

EMPLOYEE_SCHEMA = (
    "emp_id bigint, first_name string, last_name string, occupation string, email string, ssn string, "
    "salary int, dob date"
)
COMPARED_FIELDS = ["first_name", "last_name", "occupation", "email", "ssn", "salary", "dob"]


def ingest_feed(
    spark: SparkSession, feed_location: str, schema: StructType, target: str, quarantine: str
) -> DataFrame:
    """Validate landed feed lines and write typed records and a quarantine.

    ``feed_location`` holds landed lines (file_name, line_no, line,
    received_at) as Parquet; records are typed by the declared record
    ``schema`` (see :data:`tessera.sources.feed.FEED_RECORD_SCHEMA`), never
    inferred.  Returns the typed table as written.
    """
    lines = feed.distinct_lines(spark.read.parquet(feed_location))
    parsed = materialize(feed.parse_feed(lines, schema), "feed_parsed")
    feed.quarantined(parsed).write.mode("errorifexists").parquet(quarantine)
    feed.valid_records(parsed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def feed_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid change records of the feed, one per file and line, typed."""
    return ingest_feed(
        spark,
        f"{data_dir.rstrip('/')}/feed_lines.parquet",
        feed.FEED_RECORD_SCHEMA,
        new_folder(spark, "feed_records"),
        new_folder(spark, "feed_quarantine"),
    )


def ingest_extract(
    spark: SparkSession, extract_location: str, schema: StructType, target: str, quarantine: str
) -> DataFrame:
    """Convert landed extract lines by their headers into ``schema``; write typed rows and a quarantine.

    ``extract_location`` holds landed lines (file_name, line_no, line) as
    Parquet, line 0 of each file its header.  Returns the typed table as written.
    """
    lines = spark.read.parquet(extract_location).distinct()
    parsed = materialize(extract.parse_extract(lines, schema), "extract_parsed")
    extract.rejected(parsed).write.mode("errorifexists").parquet(quarantine)
    extract.converted(parsed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def extract_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the legacy extract, one per file and line that converts."""
    return ingest_extract(
        spark,
        f"{data_dir.rstrip('/')}/extract_lines.parquet",
        extract.EXTRACT_SCHEMA,
        new_folder(spark, "extract_records"),
        new_folder(spark, "extract_quarantine"),
    )


def read_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's lines read as JSON with an inferred schema; malformed lines kept as text.

    The lines are written as a JSON-lines file, then read by Spark's JSON
    reader in permissive mode, which infers the widest type per field and
    puts unparseable lines into ``corrupt_record``.
    """
    folder = new_folder(spark, "feed_jsonl")
    lines = load_table(spark, data_dir, "feed_lines").select("line")
    lines.write.mode("errorifexists").text(folder)
    records = read_json(spark, folder, corrupt_column="corrupt_record")
    if "corrupt_record" not in records.columns:
        # Inference adds the column only when some line is malformed.
        records = records.withColumn("corrupt_record", F.lit(None).cast("string"))
    # Spark refuses to read that column alone from JSON files, so the parsed rows are saved.
    return materialize(records.select(*sorted(records.columns)), "feed_records")


def copy_sources(spark: SparkSession, employees: DataFrame, extract_lines: DataFrame, target: str, quarantine: str) -> None:
    """Append a database table and the converted legacy extract to one target.

    Every data line takes part (repeats included); lines that do not convert
    go to ``quarantine`` with their reason.
    """
    parsed = materialize(extract.parse_extract(extract_lines), "extract_parsed")
    extract.rejected(parsed).write.mode("errorifexists").parquet(quarantine)
    loads.copy_tables(spark, [employees, extract.converted(parsed).drop("file_name", "line_no")], target)


def copy_sources_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and converted extract lines appended to one target table."""
    target = maintenance.create_stored_table(spark, spark.createDataFrame([], EMPLOYEE_SCHEMA), "employees_combined")
    copy_sources(
        spark,
        load_table(spark, data_dir, "employees"),
        load_table(spark, data_dir, "extract_lines"),
        target,
        new_folder(spark, "extract_quarantine"),
    )
    return spark.table(target)


def employee_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table after applying the feed's upserts and deletes in change order."""
    target = change_merge.start_merge_target(spark, load_table(spark, data_dir, "employees"), "emp_id", "employees_merged")
    return change_merge.merge_feed(spark, f"{data_dir.rstrip('/')}/feed_lines.parquet", target)


def converted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct converted extract lines (one per file and line)."""
    lines = load_table(spark, data_dir, "extract_lines").distinct()
    return extract.converted(extract.parse_extract(lines))


def employee_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emp_id: only in one source, ambiguous in the extract, or differing columns."""
    employees = load_table(spark, data_dir, "employees").select("emp_id", *COMPARED_FIELDS)
    legacy = extract.converted(extract.parse_extract(load_table(spark, data_dir, "extract_lines")))
    legacy = legacy.where(F.col("emp_id").isNotNull()).select("emp_id", *COMPARED_FIELDS)
    changes = reconcile.keyed_changes(
        employees, legacy, ["emp_id"], COMPARED_FIELDS, "first_name", labels=("employees", "extract")
    )
    status = (
        F.when(F.col("change") == "missing_in_extract", F.lit("only_employees"))
        .when(F.col("change") == "missing_in_employees", F.lit("only_extract"))
        .when(F.col("change") == "changed", F.lit("differs"))
        .otherwise(F.col("change"))
    )
    return changes.select("emp_id", status.alias("status"), F.col("changed_columns").alias("differing_columns"))


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: records and approximate 50/90/99th percentiles of landing delay in seconds."""
    parsed = feed.parse_feed(feed.distinct_lines(load_table(spark, data_dir, "feed_lines")))
    valid = feed.valid_records(parsed)
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")).cast("double") / 1e6
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], 10_000)
    return (
        valid.groupBy("op")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("__q"))
        .select(
            "op",
            F.col("records").cast("bigint").alias("records"),
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def _source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the employee table and the extract with a ``record_id`` each."""
    values = ["emp_id", "first_name", "last_name", "occupation", "email", "ssn", "salary", "dob"]
    employees = load_table(spark, data_dir, "employees").select(
        F.concat(F.lit("employees:"), F.col("emp_id").cast("string")).alias("record_id"), *values
    )
    legacy = converted_extract(spark, data_dir).select(
        F.concat(F.lit("extract:"), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias("record_id"), *values
    )
    return employees.unionByName(legacy)


def _linkage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source records, saved once for all steps."""
    return materialize(_source_records(spark, data_dir), "linkage_records")


def _people(records: DataFrame) -> DataFrame:
    keys = F.array(
        F.concat(F.lit("id:"), F.col("emp_id").cast("string")),
        F.concat(F.lit("ssn:"), normalized_ssn(F.col("ssn"))),
        F.concat(F.lit("email:"), normalized_email(F.col("email"))),
    )
    links = records.select("record_id", F.explode(F.array_compact(keys)).alias("link"))
    return linked_groups(records, links, "record_id", "link")


def employee_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the employee table and the extract grouped into people.

    Records link when they share an emp_id, a normalized identity number or
    a normalized email; groups are connected components, named by their
    smallest record id.
    """
    return _people(_linkage_records(spark, data_dir))


def pseudonymized_join_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both sources, stored for analysts with pseudonyms in place of identity numbers and emails.

    Records that would link by a number or an email share its pseudonym.  Plain
    values are replaced in the step that reads them.
    """
    keyring = load_table(spark, data_dir, "keyring")
    pseudonyms = Pseudonyms(protect.keyring_keys(keyring), protection.alias_for_code(keyring, 2))
    copy = _source_records(spark, data_dir).select(
        "record_id",
        "emp_id",
        "occupation",
        pseudonyms.of(normalized_ssn(F.col("ssn")), "ssn").alias("ssn_pseudonym"),
        pseudonyms.of(normalized_email(F.col("email")), "email").alias("email_pseudonym"),
    )
    return spark.table(maintenance.create_stored_table(spark, copy, "employees_pseudonymized"))


def employee_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person: each column from the first of the person's records that has a value for it."""
    records = _linkage_records(spark, data_dir)
    text = lambda c: F.when(F.trim(c) != "", F.col(c))
    values = {c: text(c) for c in ("first_name", "last_name", "occupation")} | {
        "email": normalized_email(F.col("email")),
        "ssn": normalized_ssn(F.col("ssn")),
        "salary": F.col("salary"),
        "dob": F.col("dob"),
    }
    first = [F.min(F.when(v.isNotNull(), F.struct("record_id", v.alias("v"))))["v"].alias(c) for c, v in values.items()]
    merged = records.join(_people(records), "record_id").groupBy("cluster_id").agg(F.count(F.lit(1)).alias("records"), *first)
    return materialize(merged, "golden_records")


def _employee_versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(feed.parse_feed(feed.distinct_lines(load_table(spark, data_dir, "feed_lines"))), "feed_parsed")
    feed.quarantined(parsed).write.mode("errorifexists").parquet(new_folder(spark, "feed_quarantine"))
    valid = parsed.where(F.col("reason").isNull())
    versions = history.version_history(load_table(spark, data_dir, "employees"), valid, "emp_id")
    return materialize(versions, "employee_versions"), valid


def employee_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every employee record with the time it held, stored as a table."""
    return _employee_versions(spark, data_dir)[0]


def monthly_workforce_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and average salary per month's end and occupation, stored as a table."""
    versions, valid = _employee_versions(spark, data_dir)
    month = F.trunc("changed_at", "month")
    first, last = valid.agg(F.min(month), F.max(month)).first()
    summary = (
        history.months_of_versions(versions, first, last)
        .groupBy("month", "occupation")
        .agg(F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("average_salary"))
    )
    return materialize(summary, "workforce_summary")


def protected_sync_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A protected employee copy kept in step with the change feed.

    Changed or new identity numbers and salaries get fresh tokens; unchanged
    ones keep theirs; deleted employees are removed.  The merge works on tokens
    throughout, so no file or shuffle holds a protected value in clear, but for
    the raw text of quarantined lines.
    """
    keyring = load_table(spark, data_dir, "keyring")
    tokens = change_merge.TokenColumns(
        tuple(protection.PROTECTED_COLUMNS), protect.keyring_keys(keyring), protection.alias_for_code(keyring, 2)
    )
    table = protection.protected_table(spark, load_table(spark, data_dir, "employees"), tokens.keys, tokens.alias)
    target = change_merge.start_merge_target(spark, spark.table(table), "emp_id", "employees_protected_sync")
    change_merge.merge_lines(spark, load_table(spark, data_dir, "feed_lines"), target, tokens=tokens)
    return spark.table(target.table)


# Valid change records, one per file and line: the validity rules in DuckDB's JSON functions.
_FEED_TEXT_FIELDS = ["first_name", "last_name", "occupation", "email", "ssn"]
_ORDER = "{'c': changed_at, 'r': received_at, 'f': file_name, 'n': line_no}"
FEED_INGEST_VALIDATED_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, line, received_at FROM feed_lines),
t AS (
  SELECT *, json_valid(line) AS ok,
         CASE WHEN json_valid(line) THEN json_type(line) END AS jt,
         CASE WHEN json_valid(line) THEN json_type(line, '$.emp_id') END AS t_emp,
         CASE WHEN json_valid(line) THEN json_type(line, '$.op') END AS t_op,
         CASE WHEN json_valid(line) THEN json_type(line, '$.changed_at') END AS t_ch,
         CASE WHEN json_valid(line) THEN json_type(line, '$.salary') END AS t_sal,
         CASE WHEN json_valid(line) THEN line->>'$.op' END AS op_text,
         CASE WHEN json_valid(line) THEN line->>'$.changed_at' END AS ch,
         CASE WHEN json_valid(line) THEN line->>'$.salary' END AS sal,
         CASE WHEN json_valid(line) THEN line->>'$.emp_id' END AS emp_text,
         CASE WHEN json_valid(line) THEN line->>'$.first_name' END AS first_name,
         CASE WHEN json_valid(line) THEN line->>'$.last_name' END AS last_name,
         CASE WHEN json_valid(line) THEN line->>'$.occupation' END AS occupation,
         CASE WHEN json_valid(line) THEN line->>'$.email' END AS email,
         CASE WHEN json_valid(line) THEN line->>'$.ssn' END AS ssn
  FROM l),
v AS (
  SELECT *,
         coalesce(jt = 'OBJECT'
           AND t_emp IN ('BIGINT', 'UBIGINT') AND TRY_CAST(emp_text AS BIGINT) IS NOT NULL
           AND t_op = 'VARCHAR' AND op_text IN ('I', 'U', 'D')
           AND t_ch = 'VARCHAR' AND regexp_full_match(ch, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}')
           AND try_strptime(ch, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL
           AND (t_sal IS NULL OR t_sal = 'NULL'
                OR (t_sal IN ('BIGINT', 'UBIGINT') AND TRY_CAST(sal AS INTEGER) IS NOT NULL)
                OR (t_sal = 'VARCHAR' AND regexp_full_match(sal, '[0-9]+') AND TRY_CAST(sal AS INTEGER) IS NOT NULL)),
           false) AS valid
  FROM t)
SELECT file_name, line_no, TRY_CAST(emp_text AS BIGINT) AS emp_id, op_text AS op,
       CAST(try_strptime(ch, '%Y-%m-%dT%H:%M:%S.%f') AS TIMESTAMP) AS changed_at,
       first_name, last_name, occupation, email, ssn, TRY_CAST(sal AS INTEGER) AS salary, received_at
FROM v WHERE valid
"""

_HAS = {f: f"coalesce(CASE WHEN json_valid(line) THEN json_exists(line, '$.{f}') END, false)" for f in [*_FEED_TEXT_FIELDS, "salary"]}
_SET_COLUMNS = ",\n       ".join(
    f"max({_ORDER}) FILTER (WHERE op IN ('I', 'U') AND {_HAS[f]}) AS {f}_o, "
    f"arg_max_null({f}, {_ORDER}) FILTER (WHERE op IN ('I', 'U') AND {_HAS[f]}) AS {f}_v"
    for f in [*_FEED_TEXT_FIELDS, "salary"]
)
_FINAL_COLUMNS = ",\n       ".join(
    f"CASE WHEN a.{f}_o IS NOT NULL AND (a.del_o IS NULL OR a.{f}_o > a.del_o) THEN a.{f}_v "
    f"WHEN a.del_o IS NULL THEN e.{f} END AS {f}"
    for f in [*_FEED_TEXT_FIELDS, "salary"]
)

# The employee table after the valid changes, in change order.
EMPLOYEE_CHANGE_MERGE_SQL = f"""
WITH r AS (
  SELECT v.*, l.line FROM ({FEED_INGEST_VALIDATED_SQL}) v
  JOIN (SELECT DISTINCT file_name, line_no, line FROM feed_lines) l USING (file_name, line_no)),
a AS (
  SELECT emp_id,
       max({_ORDER}) FILTER (WHERE op = 'D') AS del_o,
       max({_ORDER}) FILTER (WHERE op IN ('I', 'U')) AS up_o,
       {_SET_COLUMNS}
  FROM r GROUP BY emp_id)
SELECT coalesce(e.emp_id, a.emp_id) AS emp_id,
       {_FINAL_COLUMNS},
       CASE WHEN a.del_o IS NULL THEN e.dob END AS dob
FROM employees e FULL OUTER JOIN a ON e.emp_id = a.emp_id
WHERE a.emp_id IS NULL
   OR (a.del_o IS NULL AND (e.emp_id IS NOT NULL OR a.up_o IS NOT NULL))
   OR a.up_o > a.del_o
"""


def _extract_sql(distinct_lines: bool) -> str:
    """Converted extract lines (and rejects flagged) in DuckDB, mapping fields through each file's header."""
    data = "SELECT DISTINCT file_name, line_no, line" if distinct_lines else "SELECT file_name, line_no, line"
    nullable = "CASE WHEN {x} = '' OR {x} = '\\N' THEN NULL ELSE {x} END"
    raw = {f: f"fs[list_position(hdr, '{f}')]" for f in extract.EXTRACT_FIELDS}
    text = {f: nullable.format(x=raw[f]) for f in ["first_name", "last_name", "occupation", "email", "ssn"]}
    trimmed = {f: nullable.format(x=f"trim({raw[f]})") for f in ["emp_id", "salary", "dob"]}
    return rf"""
WITH h AS (
  SELECT DISTINCT file_name,
         list_transform(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: lower(trim(x))) AS hdr
  FROM extract_lines WHERE line_no = 0),
d AS ({data} FROM extract_lines WHERE line_no > 0),
f AS (
  SELECT d.file_name, d.line_no, h.hdr, string_split(regexp_replace(d.line, '\r$', ''), chr(9)) AS fs
  FROM d LEFT JOIN h USING (file_name)),
t AS (
  SELECT file_name, line_no, hdr, fs,
         {trimmed["emp_id"]} AS t_emp, {trimmed["salary"]} AS t_sal, {trimmed["dob"]} AS t_dob,
         {text["first_name"]} AS first_name, {text["last_name"]} AS last_name,
         {text["occupation"]} AS occupation, {text["email"]} AS email, {text["ssn"]} AS ssn
  FROM f),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_emp, '[+-]?[0-9]+') THEN TRY_CAST(t_emp AS BIGINT) END AS emp_id,
         CASE WHEN regexp_full_match(s_digits, '[+-]?[0-9]+') THEN TRY_CAST(s_digits AS INTEGER) END AS salary,
         coalesce(
           CASE WHEN regexp_full_match(t_dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(t_dob AS DATE) END,
           CASE WHEN regexp_full_match(t_dob, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                THEN TRY_CAST(regexp_replace(t_dob, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '\3-\1-\2') AS DATE) END
         ) AS dob
  FROM (SELECT *, CASE WHEN regexp_full_match(t_sal, '-?[0-9]{{1,3}}(,[0-9]{{3}})+') THEN replace(t_sal, ',', '')
                       ELSE t_sal END AS s_digits FROM t))
SELECT file_name, line_no, emp_id, first_name, last_name, occupation, email, ssn, salary, dob
FROM c
WHERE hdr IS NOT NULL
  AND len(fs) >= len(hdr)
  AND NOT (len(fs) > len(hdr) + 1 OR (len(fs) = len(hdr) + 1 AND trim(fs[len(fs)]) <> ''))
  AND NOT (t_emp IS NOT NULL AND emp_id IS NULL)
  AND NOT (t_sal IS NOT NULL AND salary IS NULL)
  AND NOT (t_dob IS NOT NULL AND dob IS NULL)
"""


# Typed extract rows, one per file and line that converts.
EXTRACT_INGEST_VALIDATED_SQL = _extract_sql(distinct_lines=True)

# Employees and every converted extract line, repeats included.
COPY_SOURCES_APPEND_SQL = f"""
SELECT emp_id, first_name, last_name, occupation, email, ssn, salary, dob FROM employees
UNION ALL
SELECT emp_id, first_name, last_name, occupation, email, ssn, salary, dob FROM ({_extract_sql(distinct_lines=False)})
"""

_CMP = ["first_name", "last_name", "occupation", "email", "ssn", "salary", "dob"]

# Per emp_id: only in one source, ambiguous in the extract, or the differing columns.
EMPLOYEE_SOURCE_RECONCILE_SQL = f"""
WITH x AS (SELECT DISTINCT emp_id, {", ".join(_CMP)} FROM ({_extract_sql(distinct_lines=False)}) WHERE emp_id IS NOT NULL),
xs AS (SELECT emp_id, count(*) AS n, any_value({{{", ".join(f"'{c}': {c}" for c in _CMP)}}}) AS r FROM x GROUP BY emp_id),
e AS (SELECT emp_id, {{{", ".join(f"'{c}': {c}" for c in _CMP)}}} AS r FROM employees),
j AS (SELECT coalesce(e.emp_id, xs.emp_id) AS emp_id, e.r AS er, xs.r AS xr, xs.n AS n, e.emp_id IS NOT NULL AS in_e
      FROM e FULL OUTER JOIN xs ON e.emp_id = xs.emp_id),
s AS (SELECT *, CASE WHEN n IS NULL THEN 'only_employees' WHEN NOT in_e THEN 'only_extract'
                     WHEN n > 1 THEN 'ambiguous' WHEN er IS DISTINCT FROM xr THEN 'differs' END AS status FROM j)
SELECT emp_id, status,
       CASE WHEN status = 'differs' THEN
         list_filter([{", ".join(f"CASE WHEN er.{c} IS DISTINCT FROM xr.{c} THEN '{c}' END" for c in _CMP)}],
                     lambda v: v IS NOT NULL) END AS differing_columns
FROM s WHERE status IS NOT NULL
"""


# Record linkage as a recursive walk over record-to-value links, each record
# keeping the smallest record id it can reach.
EMPLOYEE_ENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE
x AS (SELECT DISTINCT * FROM ({_extract_sql(distinct_lines=True)})),
recs AS (
  SELECT 'employees:' || emp_id AS record_id, emp_id, ssn, email FROM employees
  UNION ALL
  SELECT 'extract:' || file_name || ':' || line_no, emp_id, ssn, email FROM x),
norm AS (
  SELECT record_id, emp_id,
         CASE WHEN regexp_full_match(replace(replace(ssn, ' ', ''), '-', ''), '[0-9]{{9}}')
               AND replace(replace(ssn, ' ', ''), '-', '') <> '000000000'
              THEN replace(replace(ssn, ' ', ''), '-', '') END AS s,
         CASE WHEN length(lower(trim(email))) - length(replace(lower(trim(email)), '@', '')) = 1
              THEN lower(trim(email)) END AS e
  FROM recs),
links AS (
  SELECT record_id, 'id:' || emp_id AS link FROM norm WHERE emp_id IS NOT NULL
  UNION SELECT record_id, 'ssn:' || s FROM norm WHERE s IS NOT NULL
  UNION SELECT record_id, 'email:' || e FROM norm WHERE e IS NOT NULL),
hops AS (SELECT record_id AS a, link AS b FROM links UNION ALL SELECT link, record_id FROM links),
reach(node, label) AS (
  SELECT record_id, record_id FROM norm
  UNION
  SELECT h.b, r.label FROM reach r JOIN hops h ON r.node = h.a)
SELECT n.record_id, min(r.label) AS cluster_id
FROM norm n JOIN reach r ON r.node = n.record_id
GROUP BY n.record_id
"""
