"""SQL quality rules: each rule selects the rows it rejects.

Rules are configuration (a handful of rows), read on the driver.  Each
active rule runs as its own Spark job that writes its rejected rows to the
quarantine and counts them while writing, so one failing rule never stops
the others and the data is read once per rule.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import TIMESTAMP_FORMAT

REPORT_SCHEMA = (
    "rule_id bigint, rule_name string, rejects bigint, passed boolean, error_category string, error string"
)
# JSON rendering of a rejected row: every column, NULL as null, full timestamps.
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


class QualityRulesFailed(Exception):
    """Raised after the report is written when a rule did not pass."""


@dataclass
class RuleOutcome:
    rule_id: int
    rule_name: str
    rejects: int | None
    error_category: str
    error: str | None

    def row(self) -> tuple:
        passed = self.rejects == 0
        category = None if passed else self.error_category
        return (self.rule_id, self.rule_name, self.rejects, passed, category, self.error)


def as_records(df: DataFrame) -> DataFrame:
    """Each row as a JSON object text with one member per column."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), RECORD_JSON_OPTIONS).alias("record"))


def check_rules(
    spark: SparkSession, rules: DataFrame, quarantine: str, report_path: str, fail: bool = False
) -> DataFrame:
    """Run every active rule; write rejects and a report; return the report.

    Rejected rows go to ``quarantine`` as ``(rule_id, target_table, record)``.
    The report has one row per active rule: rejects (NULL when the rule
    cannot run), passed (false then), the rule's error category when not passed, and the
    error message.  With ``fail=True`` the job raises after writing the
    report if any rule did not pass.
    """
    active = rules.where(F.col("active_flag") == "Y").orderBy("rule_id").collect()
    outcomes = []
    for rule in active:
        counted = Observation(f"rule_{uuid.uuid4().hex}")
        try:
            rejected = spark.sql(rule.rule_sql)
            tagged = as_records(rejected).select(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(rule.target_table).alias("target_table"),
                "record",
            )
            tagged.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(quarantine)
            outcomes.append(RuleOutcome(rule.rule_id, rule.rule_name, int(counted.get["n"]), rule.error_category, None))
        except Exception as e:
            message = str(e).strip().splitlines()[0] if str(e).strip() else type(e).__name__
            outcomes.append(RuleOutcome(rule.rule_id, rule.rule_name, None, rule.error_category, message))
    report = spark.createDataFrame([o.row() for o in outcomes], REPORT_SCHEMA)
    report.write.mode("errorifexists").parquet(report_path)
    if fail and any(o.rejects != 0 for o in outcomes):
        raise QualityRulesFailed([o.rule_name for o in outcomes if o.rejects != 0])
    return spark.read.parquet(report_path)
