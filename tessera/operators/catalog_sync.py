"""Object inventories of two environments and the DDL that aligns them.

Raw catalog listings become one row per environment, kind and qualified name;
inventories are compared by name and definition; the differences become an
ordered table of DDL statements that is returned as data and never run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.reconcile import new_or_changed
from tessera.operators.relational import number_rows
from tessera.workspace import discard, materialize, materialized_folder

# Leading or trailing white space in the Unicode sense (tab, CR, LF, no-break
# space and the like), matched by Java's Unicode character classes.
OUTER_WHITESPACE = r"(?U)\A\s+|\s+\z"

# Kinds of catalog objects and the phase in which the sync plan creates them.
PHASES = {"database": 1, "schema": 2, "view": 3, "procedure": 4}


def strip_outer_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; keep inner text as is."""
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def qualified_name() -> Column:
    """The object name used for comparison, by kind.

    database: ``db``; schema: ``db.schema``; view: ``schema.view``;
    procedure: ``schema.proc`` followed by its argument list (``()`` when
    absent) so that overloads stay distinct.
    """
    kind = F.col("kind")
    return (
        F.when(kind == "database", F.col("database_name"))
        .when(kind == "schema", F.concat(F.col("database_name"), F.lit("."), F.col("schema_name")))
        .when(kind == "view", F.concat(F.col("schema_name"), F.lit("."), F.col("object_name")))
        .when(
            kind == "procedure",
            F.concat(
                F.col("schema_name"), F.lit("."), F.col("object_name"), F.coalesce(F.col("arguments"), F.lit("()"))
            ),
        )
    )


def normalize_inventory(listing: DataFrame, keep_database: bool = False) -> DataFrame:
    """One row per env, kind and qualified name, definitions stripped.

    When a name is listed several times the latest ``listed_at`` wins.  The
    choice is a ``max`` over a struct, so it combines map-side and a name
    listed many times never gathers in one task.
    """
    definition = F.when(F.col("kind").isin("view", "procedure"), strip_outer_whitespace(F.col("definition")))
    rows = listing.select(
        "env", "kind", qualified_name().alias("name"), "listed_at", definition.alias("definition"), "database_name"
    )
    latest = rows.groupBy("env", "kind", "name").agg(
        F.max(F.struct("listed_at", "definition", "database_name")).alias("__l")
    )
    cols = [F.col("env"), F.col("kind"), F.col("name"), F.col("__l.definition").alias("definition")]
    if keep_database:
        cols.append(F.col("__l.database_name").alias("database_name"))
    return latest.select(*cols)


def missing_names(source: DataFrame, target: DataFrame, kinds: list[str]) -> DataFrame:
    """Distinct (kind, name) pairs of the given kinds in the source and not the target."""
    src = source.where(F.col("kind").isin(*kinds)).select("kind", "name")
    tgt = target.where(F.col("kind").isin(*kinds)).select("kind", "name")
    return src.subtract(tgt)


def changed_definitions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Views and procedures the source holds that the target lacks or defines differently.

    Inputs are normalized inventories of one environment each.  Definitions
    compare exactly after the outer white-space strip.  Objects listed
    without a name take no part.
    """
    kinds = ["view", "procedure"]
    named = F.col("kind").isin(*kinds) & F.col("name").isNotNull()
    src = source.where(named).select("kind", "name", "definition")
    tgt = target.where(named).select("kind", "name", "definition")
    changes = new_or_changed(src, tgt, ["kind", "name"], ["definition"], target_prefix="target_")
    return changes.select(
        "kind",
        "name",
        "change",
        F.col("definition").alias("source_definition"),
        F.col("target_definition"),
    )


def ddl_statement(kind: Column, name: Column, definition: Column) -> Column:
    """The statement that creates an object; NULL without a name or, where one is needed, a definition."""
    return (
        F.when(kind == "database", F.concat(F.lit("CREATE DATABASE "), name, F.lit(";")))
        .when(kind == "schema", F.concat(F.lit("CREATE SCHEMA "), name, F.lit(";")))
        .when(kind == "view", F.concat(F.lit("CREATE OR REPLACE VIEW "), name, F.lit(" AS "), definition, F.lit(";")))
        .when(kind == "procedure", F.concat(F.lit("CREATE OR REPLACE PROCEDURE "), name, F.lit(" "), definition, F.lit(";")))
    )


def plan_effects(plan: DataFrame, later: DataFrame) -> DataFrame:
    """Which statements of a sync plan took effect, judged by a later inventory of the target.

    A statement took effect when the object listed later would give the same
    statement: it exists and, for views and procedures, has the definition
    that was set.  ``listed_definition`` is the later one.
    """
    listed = later.select("kind", "name", F.col("definition").alias("listed_definition"), F.lit(True).alias("__listed"))
    same = ddl_statement(F.col("kind"), F.col("name"), F.col("listed_definition")) == F.col("statement")
    return plan.join(listed, ["kind", "name"], "left").select(
        "seq", "kind", "name", "statement", F.coalesce(F.col("__listed") & same, F.lit(False)).alias("took_effect"), "listed_definition"
    )


def sync_plan(source: DataFrame, target: DataFrame) -> DataFrame:
    """Ordered DDL statements that bring the target environment up to the source.

    Phase 1 creates missing databases, phase 2 missing schemas, phase 3
    missing or changed views, phase 4 missing or changed procedures.  Nothing
    is dropped and nothing is executed; ``seq`` numbers the statements by
    phase, then name in code point order.  Objects listed without a name or a
    definition give no statement.
    """
    containers = missing_names(source, target, ["database", "schema"]).select(
        "kind", "name", F.lit(None).cast("string").alias("source_definition")
    )
    objects = changed_definitions(source, target).select("kind", "name", "source_definition")
    statement = ddl_statement(F.col("kind"), F.col("name"), F.col("source_definition"))
    phase = F.create_map(*[x for k, v in PHASES.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    # Objects without a name or definition cannot be created; they give no statement.
    plan = (
        containers.unionByName(objects)
        .select(phase.cast("int").alias("phase"), "kind", "name", statement.alias("statement"))
        .where(F.col("statement").isNotNull())
    )
    numbered = number_rows(plan, [F.col("phase").asc(), F.col("name").asc()], "seq")
    return numbered.select("seq", "phase", "kind", "name", "statement")


def drift_by_database(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per database: views and procedures missing in the target, changed, or only in the target.

    Inputs are normalized inventories with ``database_name`` kept; objects
    listed without a name take no part.
    """
    kinds = ["view", "procedure"]
    named = F.col("kind").isin(*kinds) & F.col("name").isNotNull()
    src = source.where(named).select(
        "kind", "name", F.col("definition").alias("s_def"), F.col("database_name").alias("s_db"), F.lit(True).alias("s")
    )
    tgt = target.where(named).select(
        "kind", "name", F.col("definition").alias("t_def"), F.col("database_name").alias("t_db"), F.lit(True).alias("t")
    )
    joined = src.join(tgt, ["kind", "name"], "full_outer")
    s_present, t_present = F.col("s").isNotNull(), F.col("t").isNotNull()
    return joined.groupBy(F.coalesce("s_db", "t_db").alias("database_name")).agg(
        F.count(F.when(s_present & ~t_present, 1)).cast("bigint").alias("missing_in_target"),
        F.count(F.when(s_present & t_present & ~F.col("s_def").eqNullSafe(F.col("t_def")), 1))
        .cast("bigint")
        .alias("changed"),
        F.count(F.when(~s_present & t_present, 1)).cast("bigint").alias("only_in_target"),
    )


# A qualified identifier inside SQL text: ``schema.object`` or longer.
QUALIFIED_IDENTIFIER = r"((?:[A-Za-z_][A-Za-z0-9_$]*\.)+[A-Za-z_][A-Za-z0-9_$]*)"


def view_dependency_levels(views: DataFrame) -> DataFrame:
    """Creation level of each view statement: 0 reads no planned view, else 1 + its deepest dependency.

    ``views`` holds ``name`` and ``statement``.  A view depends on another
    planned view when its statement names it as ``schema.view``, with or without
    a database before it, compared without regard to case; views whose names
    differ only in case don't depend on each other.  Views on a dependency
    cycle, or behind one, get a NULL level.

    The longest path between any two views is found by joining paths end to
    end, which doubles their reach each round, so a chain of a hundred views
    takes seven rounds.
    """
    names = views.select("name", F.upper("name").alias("__uname"))
    refs = views.select(
        "name", F.explode(F.regexp_extract_all("statement", F.lit(QUALIFIED_IDENTIFIER), 1)).alias("__ref")
    ).select("name", F.upper(F.substring_index("__ref", ".", -2)).alias("__uname")).distinct()
    paths = materialize(
        refs.join(names.withColumnRenamed("name", "dep"), "__uname")
        .where(F.upper("dep") != F.upper("name"))
        .select("name", "dep", F.lit(1).cast("bigint").alias("steps")),
        "view_paths",
    )
    known = None
    while True:
        found = paths.agg(F.count(F.lit(1)), F.sum("steps")).first()
        if found == known:
            break
        known = found
        # Paths are not continued through views that reach themselves, so lengths stay finite.
        cyclic = paths.where(F.col("name") == F.col("dep")).select("name")
        onward = paths.join(cyclic, "name", "left_anti").select(
            F.col("name").alias("dep"), F.col("dep").alias("__end"), F.col("steps").alias("__more")
        )
        longer = paths.join(onward, "dep").select("name", F.col("__end").alias("dep"), (F.col("steps") + F.col("__more")).alias("steps"))
        previous = materialized_folder(paths)
        is_cycle = F.col("name") == F.col("dep")
        paths = materialize(
            paths.unionByName(longer)
            .groupBy("name", "dep")
            .agg(F.max("steps").alias("steps"))
            .select("name", "dep", F.when(is_cycle, F.lit(0)).otherwise(F.col("steps")).alias("steps")),
            "view_paths",
        )
        if previous is not None:
            discard(views.sparkSession, previous)
    cyclic = paths.where(F.col("name") == F.col("dep")).select("name")
    blocked = paths.join(cyclic.withColumnRenamed("name", "dep"), "dep", "left_semi").select("name").union(cyclic).distinct()
    deepest = paths.groupBy("name").agg(F.max("steps").alias("__deepest"))
    return (
        views.join(deepest, "name", "left")
        .join(blocked.withColumn("__blocked", F.lit(True)), "name", "left")
        .select(*views.columns, F.when(F.col("__blocked").isNull(), F.coalesce("__deepest", F.lit(0))).cast("int").alias("level"))
    )
