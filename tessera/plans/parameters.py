"""Jobs over the parameter table of two environments (``env_parameters``).

Each job takes a Spark session and the folder holding the tables and returns
its result as a DataFrame.  The QA side is ``env = 'QA'``, the UAT side
``env = 'UAT'``; the ten other columns are the compared row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import maintenance, reconcile
from tessera.operators.drift import drift_origin
from tessera.operators.invented_rows import invent_rows
from tessera.sources.tables import load_table
from tessera.workspace import new_folder

PARAMETER_COLUMNS = [
    "system_name",
    "process_name",
    "object_name",
    "parameter_name",
    "parameter_value",
    "active_flag",
    "created_by",
    "updated_by",
    "updated_timestamp",
    "status_flag",
]
PARAMETER_KEY = ["system_name", "process_name", "object_name", "parameter_name"]
SIDES = ("QA", "UAT")


def environment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each distinct parameter row in QA and in UAT, from one scan of the table."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.tagged_counts(params, "env", SIDES, PARAMETER_COLUMNS)


def parameter_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between QA and UAT under plain equality, tagged by side."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.table_diff(params, columns=PARAMETER_COLUMNS, labels=SIDES, side_column="env")


def parameter_diff_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The QA/UAT difference with NULL equal to NULL."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.table_diff(params, columns=PARAMETER_COLUMNS, labels=SIDES, null_safe=True, side_column="env")


def parameter_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match on all ten columns with ``in_qa`` / ``in_uat`` flags."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.full_outer_match(
        params, columns=PARAMETER_COLUMNS, flags=("in_qa", "in_uat"), sides=SIDES, side_column="env"
    )


def parameters_only_in_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """QA rows without an equal UAT row, repeated as in QA."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.unmatched_rows(params, columns=PARAMETER_COLUMNS, sides=SIDES, side_column="env")


def parameter_changes_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter key: missing on a side, ambiguous, or changed."""
    params = load_table(spark, data_dir, "env_parameters")
    compared = [c for c in PARAMETER_COLUMNS if c not in PARAMETER_KEY]
    return reconcile.tagged_keyed_changes(
        params, "env", SIDES, PARAMETER_KEY, compared, "parameter_value", labels=("qa", "uat")
    )


def parameter_drift_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: rows per side and rows per side reported by the diff."""
    totals = reconcile.totals_from_counts(environment_counts(spark, data_dir), "system_name")
    return totals.select(
        "system_name",
        F.col("left_rows").alias("qa_rows"),
        F.col("right_rows").alias("uat_rows"),
        F.col("left_only_rows").alias("qa_only_rows"),
        F.col("right_only_rows").alias("uat_only_rows"),
    )


def parameter_checksums_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: whether QA and UAT hold the same multiset of rows."""
    params = load_table(spark, data_dir, "env_parameters")
    sums = reconcile.tagged_checksums(params, "env", SIDES, PARAMETER_COLUMNS, "system_name")
    return sums.select(
        "system_name",
        F.col("left_rows").cast("bigint").alias("qa_rows"),
        F.col("right_rows").cast("bigint").alias("uat_rows"),
        "same",
    )


def duplicate_parameter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated within one environment, with their number of copies."""
    params = load_table(spark, data_dir, "env_parameters")
    return reconcile.duplicate_rows(params, ["env", *PARAMETER_COLUMNS])


def latest_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment and key: the latest row and how many rows the key has."""
    params = load_table(spark, data_dir, "env_parameters")
    latest = reconcile.latest_per_key(
        params,
        ["env", *PARAMETER_KEY],
        "updated_timestamp",
        ["parameter_value", "active_flag", "status_flag", "updated_by"],
        "versions",
    )
    return latest.select(
        "env", *PARAMETER_KEY, "parameter_value", "active_flag", "status_flag", "updated_by",
        "updated_timestamp", "versions",
    )


def parameter_drift_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters that now differ between QA and UAT: when both last agreed, and which side has moved since."""
    return drift_origin(
        load_table(spark, data_dir, "parameter_snapshots"), "snapshot_at", "env", SIDES, PARAMETER_KEY, "parameter_value"
    )


def synthetic_parameters(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """An invented parameter table as large and as skewed as the real one, stored as a table."""
    source = load_table(spark, data_dir, "env_parameters")
    rows = invent_rows(source, source.count(), seed, ["object_name"], ["parameter_value"], ["updated_timestamp"])
    return spark.table(maintenance.create_stored_table(spark, rows, "parameters_invented"))


def promote_environment(
    spark: SparkSession,
    params: DataFrame,
    source_env: str,
    target_env: str,
    target_folder: str,
) -> tuple[DataFrame, dict[str, int]]:
    """Bring ``target_env`` up to ``source_env`` and store the new parameter table.

    For every key the source holds the target takes the source rows; keys only
    in the target stay; other environments are untouched.  The new table is
    written in full to ``target_folder`` in one write, so readers see either
    the old or the new version.  Returns the promoted target rows and the
    counts of keys inserted, replaced and kept.
    """
    source = params.where(F.col("env") == source_env).select(*PARAMETER_COLUMNS)
    target = params.where(F.col("env") == target_env).select(*PARAMETER_COLUMNS)
    others = params.where(~F.col("env").isin(source_env, target_env) | F.col("env").isNull())
    promoted, report = reconcile.replace_keys_from(source, target, PARAMETER_KEY)
    new_table = (
        others.unionByName(params.where(F.col("env") == source_env))
        .unionByName(promoted.withColumn("env", F.lit(target_env)).select(*params.columns))
    )
    new_table.write.mode("errorifexists").parquet(target_folder)
    counts = report.first().asDict()
    stored = spark.read.parquet(target_folder)
    return stored.where(F.col("env") == target_env).select(*PARAMETER_COLUMNS), counts


def promote_parameters_to_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """QA after taking every key UAT holds from UAT; QA-only keys stay."""
    params = load_table(spark, data_dir, "env_parameters")
    folder = new_folder(spark, "env_parameters_promoted")
    promoted, _ = promote_environment(spark, params, "UAT", "QA", folder)
    return promoted


def parameter_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a parameter had in the monthly snapshots, with the first and last time it was seen."""
    snapshots = load_table(spark, data_dir, "parameter_snapshots")
    seen = F.col("snapshot_at").cast("timestamp_ntz")
    return snapshots.groupBy("env", *PARAMETER_KEY, "parameter_value").agg(
        F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen")
    )


def parameter_orphan_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows naming a system the control table lacks, counted per env and name."""
    params = load_table(spark, data_dir, "env_parameters")
    systems = load_table(spark, data_dir, "systems").select("system_name")
    # Aggregate first: the anti join then sees one row per env and name.
    per_name = params.groupBy("env", "system_name").agg(F.count(F.lit(1)).alias("rows"))
    return per_name.join(systems, "system_name", "left_anti").select("env", "system_name", "rows")


def approx_distinct_parameter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, an estimate of distinct (process, object, parameter) keys.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per task and system however skewed the systems are.
    """
    params = load_table(spark, data_dir, "env_parameters")
    key = F.struct("process_name", "object_name", "parameter_name")
    return params.groupBy("system_name").agg(
        F.approx_count_distinct(key, rsd=0.01).cast("bigint").alias("distinct_keys")
    )


_QA = "(SELECT * EXCLUDE (env) FROM env_parameters WHERE env = 'QA')"
_UAT = "(SELECT * EXCLUDE (env) FROM env_parameters WHERE env = 'UAT')"
_EQ = " AND ".join(f"a.{c} = b.{c}" for c in PARAMETER_COLUMNS)
_EQ_NULL_SAFE = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in PARAMETER_COLUMNS)
_COLS = ", ".join(PARAMETER_COLUMNS)
_A_COLS = ", ".join(f"a.{c}" for c in PARAMETER_COLUMNS)

# Plain-equality diff written with NOT EXISTS, independent of the count-based plan.
PARAMETER_VALUE_HISTORY_SQL = f"""
SELECT env, {', '.join(PARAMETER_KEY)}, parameter_value, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
FROM parameter_snapshots GROUP BY ALL
"""

PARAMETER_DIFF_SQL = f"""
SELECT 'QA' AS Source, {_A_COLS} FROM {_QA} a WHERE NOT EXISTS (SELECT 1 FROM {_UAT} b WHERE {_EQ})
UNION ALL
SELECT 'UAT' AS Source, {_A_COLS} FROM {_UAT} a WHERE NOT EXISTS (SELECT 1 FROM {_QA} b WHERE {_EQ})
"""

# The same with NULL equal to NULL.
PARAMETER_DIFF_NULL_SAFE_SQL = f"""
SELECT 'QA' AS Source, {_A_COLS} FROM {_QA} a WHERE NOT EXISTS (SELECT 1 FROM {_UAT} b WHERE {_EQ_NULL_SAFE})
UNION ALL
SELECT 'UAT' AS Source, {_A_COLS} FROM {_UAT} a WHERE NOT EXISTS (SELECT 1 FROM {_QA} b WHERE {_EQ_NULL_SAFE})
"""

# Full outer join on all ten columns with presence flags.
PARAMETER_FULL_MATCH_SQL = f"""
SELECT a.__p IS NOT NULL AS in_qa, b.__p IS NOT NULL AS in_uat,
       {", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in PARAMETER_COLUMNS)}
FROM (SELECT *, 1 AS __p FROM {_QA}) a FULL OUTER JOIN (SELECT *, 1 AS __p FROM {_UAT}) b ON {_EQ}
"""

# QA rows with no equal UAT row.
PARAMETERS_ONLY_IN_QA_SQL = f"""
SELECT {_A_COLS} FROM {_QA} a WHERE NOT EXISTS (SELECT 1 FROM {_UAT} b WHERE {_EQ})
"""

_KEY = ", ".join(PARAMETER_KEY)
_SIX = [c for c in PARAMETER_COLUMNS if c not in PARAMETER_KEY]

# Keyed change classification over distinct rows per side.
PARAMETER_CHANGES_KEYED_SQL = f"""
WITH q AS (SELECT DISTINCT {_COLS} FROM {_QA}),
     u AS (SELECT DISTINCT {_COLS} FROM {_UAT}),
     qk AS (SELECT {_KEY}, count(*) AS n, any_value(parameter_value) AS v,
                   any_value(struct_pack({", ".join(f"{c} := {c}" for c in _SIX)})) AS r
            FROM q GROUP BY {_KEY}),
     uk AS (SELECT {_KEY}, count(*) AS n, any_value(parameter_value) AS v,
                   any_value(struct_pack({", ".join(f"{c} := {c}" for c in _SIX)})) AS r
            FROM u GROUP BY {_KEY}),
     j AS (SELECT {", ".join(f"coalesce(qk.{k}, uk.{k}) AS {k}" for k in PARAMETER_KEY)},
                  qk.n AS qn, uk.n AS un, qk.v AS qv, uk.v AS uv, qk.r AS qr, uk.r AS ur
           FROM qk FULL OUTER JOIN uk ON {" AND ".join(f"qk.{k} = uk.{k}" for k in PARAMETER_KEY)}),
     c AS (SELECT *, CASE WHEN qn IS NULL THEN 'missing_in_qa' WHEN un IS NULL THEN 'missing_in_uat'
                          WHEN qn > 1 OR un > 1 THEN 'ambiguous'
                          WHEN qr IS DISTINCT FROM ur THEN 'changed' END AS change FROM j)
SELECT {_KEY}, change,
       CASE WHEN change <> 'ambiguous' AND qn = 1 THEN qv END AS qa_value,
       CASE WHEN change <> 'ambiguous' AND un = 1 THEN uv END AS uat_value,
       CASE WHEN change = 'changed' THEN
            list_filter([{", ".join(f"CASE WHEN qr.{c} IS DISTINCT FROM ur.{c} THEN '{c}' END" for c in _SIX)}],
                        lambda x: x IS NOT NULL) END AS changed_columns
FROM c WHERE change IS NOT NULL
"""

# Per-system row counts and diff counts.
PARAMETER_DRIFT_BY_SYSTEM_SQL = f"""
WITH d AS ({PARAMETER_DIFF_SQL}),
     s AS (SELECT system_name, count(*) FILTER (WHERE env = 'QA') AS qa_rows,
                  count(*) FILTER (WHERE env = 'UAT') AS uat_rows
           FROM env_parameters WHERE env IN ('QA', 'UAT') GROUP BY system_name),
     o AS (SELECT system_name, count(*) FILTER (WHERE Source = 'QA') AS qa_only_rows,
                  count(*) FILTER (WHERE Source = 'UAT') AS uat_only_rows FROM d GROUP BY system_name)
SELECT s.system_name, s.qa_rows, s.uat_rows, coalesce(o.qa_only_rows, 0) AS qa_only_rows,
       coalesce(o.uat_only_rows, 0) AS uat_only_rows
FROM s LEFT JOIN o ON s.system_name = o.system_name
"""

# Exact multiset comparison per system.
PARAMETER_CHECKSUMS_BY_SYSTEM_SQL = f"""
WITH g AS (SELECT {_COLS}, count(*) FILTER (WHERE env = 'QA') AS nq, count(*) FILTER (WHERE env = 'UAT') AS nu
           FROM env_parameters WHERE env IN ('QA', 'UAT') GROUP BY ALL)
SELECT system_name, sum(nq)::BIGINT AS qa_rows, sum(nu)::BIGINT AS uat_rows, bool_and(nq = nu) AS same
FROM g GROUP BY system_name
"""

# Groups of identical rows within an environment.
DUPLICATE_PARAMETER_ROWS_SQL = f"""
SELECT env, {_COLS}, count(*) AS copies FROM env_parameters GROUP BY ALL HAVING count(*) > 1
"""

# Promotion of UAT keys into QA.
PROMOTE_PARAMETERS_TO_QA_SQL = f"""
SELECT {_COLS} FROM {_UAT} u
UNION ALL
SELECT {_A_COLS} FROM {_QA} a
WHERE NOT EXISTS (SELECT 1 FROM {_UAT} b WHERE {" AND ".join(f"a.{k} = b.{k}" for k in PARAMETER_KEY)})
"""

# Orphan parameter rows per env and system name.
PARAMETER_ORPHAN_SYSTEMS_SQL = """
SELECT env, system_name, count(*) AS rows FROM env_parameters p
WHERE NOT EXISTS (SELECT 1 FROM systems s WHERE s.system_name = p.system_name)
GROUP BY env, system_name
"""

# Latest row per key, ties on the timestamp broken by the greatest carried values
# (NULL lowest), which is the row a max over (timestamp, values) picks.
LATEST_PARAMETER_VALUES_SQL = """
SELECT env, system_name, process_name, object_name, parameter_name,
       l.parameter_value, l.active_flag, l.status_flag, l.updated_by, l.updated_timestamp, versions
FROM (
  SELECT env, system_name, process_name, object_name, parameter_name, count(*) AS versions,
         first({'updated_timestamp': updated_timestamp, 'parameter_value': parameter_value,
                'active_flag': active_flag, 'status_flag': status_flag, 'updated_by': updated_by}
               ORDER BY updated_timestamp DESC NULLS LAST, parameter_value DESC NULLS LAST,
                        active_flag DESC NULLS LAST, status_flag DESC NULLS LAST, updated_by DESC NULLS LAST) AS l
  FROM env_parameters GROUP BY env, system_name, process_name, object_name, parameter_name)
"""

# Whole sets of values compared as sorted lists; 'v' and 'n' tell texts from NULL.
PARAMETER_DRIFT_ORIGIN_SQL = """
WITH states AS (
    SELECT system_name, process_name, object_name, parameter_name, env, date_trunc('month', snapshot_at)::DATE AS month,
           list_sort(list(DISTINCT CASE WHEN parameter_value IS NULL THEN 'n' ELSE 'v' || parameter_value END)) AS held
    FROM parameter_snapshots GROUP BY ALL),
newest AS (SELECT max(month) AS month FROM (SELECT month FROM states GROUP BY month HAVING count(DISTINCT env) = 2)),
sides AS (
    SELECT struct_pack(system_name, process_name, object_name, parameter_name) AS k, month,
           any_value(held) FILTER (env = 'QA') AS qa, any_value(held) FILTER (env = 'UAT') AS uat
    FROM states GROUP BY ALL),
agreed AS (SELECT k, max(month) AS month FROM sides WHERE qa = uat AND month < (SELECT month FROM newest) GROUP BY k)
SELECT now.k.system_name, now.k.process_name, now.k.object_name, now.k.parameter_name, agreed.month AS last_agreed,
       CASE WHEN agreed.month IS NULL THEN NULL
            WHEN now.uat IS NOT DISTINCT FROM before.qa THEN 'QA'
            WHEN now.qa IS NOT DISTINCT FROM before.qa THEN 'UAT' ELSE 'both' END AS moved
FROM sides now JOIN newest USING (month)
LEFT JOIN agreed ON agreed.k IS NOT DISTINCT FROM now.k
LEFT JOIN sides before ON before.k IS NOT DISTINCT FROM now.k AND before.month = agreed.month
WHERE now.qa IS DISTINCT FROM now.uat
"""
