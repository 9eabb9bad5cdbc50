"""Grading-day planning: worklists, folder renames and the purge list.

The gradesheet is numbered in sheet order (0-based, gap-free); each row's
folder label is ``<idx+1>__<full name>`` lower-cased with spaces made ``_``.
Assignments alternate between the two busiest graders by parity. For one
assignment the grader's rows become a rename plan against that assignment's
submission folder listing, and the remaining directories whose final name
does not start with a digit form the purge list. Nothing on disk is changed:
the plans are tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import shared_dir
from cohortkit.functions.text import folder_label, grader_for
from cohortkit.operators.ordinal import positions


def indexed_gradesheet(gradesheet: DataFrame) -> DataFrame:
    """Gradesheet rows with ``idx`` = number of rows with a smaller row_key.

    Fields are kept as typed: no trimming or case change.
    """
    return positions(gradesheet, [F.col("row_key").asc()], (), "idx")


def labelled_gradesheet(gradesheet: DataFrame) -> DataFrame:
    """Indexed gradesheet rows with their folder label."""
    return indexed_gradesheet(gradesheet).withColumn("label", folder_label("idx", "full_name"))


def graders(gradesheet: DataFrame) -> tuple[str | None, str | None]:
    """(odd, even) graders: the most and second most frequent ``ta`` values.

    Ties go to the bytewise smaller name. This is a top-2 over the grader
    counts, so only two rows reach the driver.
    """
    top = (
        gradesheet.where(F.col("ta").isNotNull())
        .groupBy("ta")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("ta").asc())
        .limit(2)
        .collect()
    )
    names = [r["ta"] for r in top] + [None, None]
    return names[0], names[1]


def grader_of(assignment: int, odd: str | None, even: str | None) -> str | None:
    """The grader of one assignment number (mathematical parity)."""
    return odd if assignment % 2 == 1 else even


def rotation(assignments: DataFrame, odd: str | None, even: str | None) -> DataFrame:
    """(assignment, grader) for each distinct assignment number."""
    return assignments.select("assignment").distinct().select(
        "assignment", grader_for("assignment", odd, even).alias("grader")
    )


def for_grader(gradesheet: DataFrame, grader: str | None) -> DataFrame:
    """Rows whose ``ta`` equals the grader exactly (case and spaces matter)."""
    if grader is None:
        return gradesheet.where(F.lit(False))
    return gradesheet.where(F.col("ta") == F.lit(grader))


def worklist(labelled: DataFrame, grader: str | None) -> DataFrame:
    """The grader's rows: row_key, label, handle, grader. Numbers keep gaps."""
    return for_grader(labelled, grader).select(
        "row_key", "label", F.col("github_handle").alias("handle"), F.col("ta").alias("grader")
    )


def worklists(labelled: DataFrame, graders_by_assignment: DataFrame) -> DataFrame:
    """Worklists of many assignments at once: (assignment, row_key, label, handle, grader)."""
    return labelled.join(
        graders_by_assignment, labelled["ta"] == graders_by_assignment["grader"], "inner"
    ).select("assignment", "row_key", "label", F.col("github_handle").alias("handle"), "grader")


def _one_pass_status(work: DataFrame, entries: DataFrame) -> DataFrame:
    """Statuses assuming no handle is spelled like another row's label.

    Labels are unique on a sheet (their number is the sheet position), so a
    label created by one move never blocks another; the first movable row of
    a handle renames it and later rows of that handle find it gone.
    """
    has_handle = entries.select("assignment", F.col("name").alias("handle"), F.lit(True).alias("_has_handle"))
    has_label = entries.select("assignment", F.col("name").alias("label"), F.lit(True).alias("_label_taken"))
    rows = (
        work.join(has_handle, ["assignment", "handle"], "left")
        .join(has_label, ["assignment", "label"], "left")
        .withColumn("_has_handle", F.coalesce("_has_handle", F.lit(False)))
        .withColumn("_label_taken", F.coalesce("_label_taken", F.lit(False)))
    )
    movable = F.col("_has_handle") & F.col("label").isNotNull() & ~F.col("_label_taken")
    first_move = rows.where(movable).groupBy("assignment", "handle").agg(F.min("row_key").alias("_first_move"))
    rows = rows.join(first_move, ["assignment", "handle"], "left")
    status = (
        F.when(F.col("handle").isNull() | ~F.col("_has_handle"), F.lit("missing"))
        .when(F.col("row_key") == F.col("_first_move"), F.lit("rename"))
        .when(F.col("row_key") > F.col("_first_move"), F.lit("missing"))
        .otherwise(F.lit("conflict"))
    )
    return rows.select("assignment", "row_key", "handle", "label", status.alias("status"))


def _replay_status(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Recompute every row's status from the moves of earlier rows in ``plan``.

    A name is present at a row when the latest earlier move touching it
    created it, or, without such a move, when the listing has it. This is an
    as-of lookup: move events and name lookups of one (assignment, name) are
    ordered by row_key, lookups before moves at the same row.
    """
    moves = plan.where(F.col("status") == "rename")
    events = moves.select("assignment", F.col("handle").alias("name"), "row_key", F.lit(False).alias("_ev")).unionByName(
        moves.select("assignment", F.col("label").alias("name"), "row_key", F.lit(True).alias("_ev"))
    )
    lookups = plan.select("assignment", F.col("handle").alias("name"), "row_key", F.lit("h").alias("_role")).unionByName(
        plan.select("assignment", F.col("label").alias("name"), "row_key", F.lit("l").alias("_role"))
    ).where(F.col("name").isNotNull())
    both = events.select("*", F.lit(None).cast("string").alias("_role"), F.lit(1).alias("_order")).unionByName(
        lookups.select("*", F.lit(None).cast("boolean").alias("_ev"), F.lit(0).alias("_order"))
    )
    before = (
        Window.partitionBy("assignment", "name")
        .orderBy("row_key", "_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    listed = entries.select("assignment", "name", F.lit(True).alias("_listed"))
    seen = (
        both.withColumn("_last", F.last("_ev", ignorenulls=True).over(before))
        .where(F.col("_role").isNotNull())
        .join(listed, ["assignment", "name"], "left")
        .withColumn("_present", F.coalesce("_last", "_listed", F.lit(False)))
        .groupBy("assignment", "row_key")
        .agg(
            F.max(F.when(F.col("_role") == "h", F.col("_present"))).alias("_h"),
            F.max(F.when(F.col("_role") == "l", F.col("_present"))).alias("_l"),
        )
    )
    rows = plan.drop("status").join(seen, ["assignment", "row_key"], "left")
    status = (
        F.when(F.col("handle").isNull() | ~F.coalesce("_h", F.lit(False)), F.lit("missing"))
        .when(F.col("label").isNull() | F.coalesce("_l", F.lit(False)), F.lit("conflict"))
        .otherwise(F.lit("rename"))
    )
    return rows.select("assignment", "row_key", "handle", "label", status.alias("status"))


def rename_plans(work: DataFrame, listing: DataFrame) -> DataFrame:
    """Status of each worklist row's move from handle to label, per assignment.

    Rows are taken in row_key order against the assignment's entries (files
    and folders): ``missing`` when the handle is null or no entry has that
    name (an earlier rename of the same handle removed it); else ``conflict``
    when the label is null or an entry already has it (also one created by
    an earlier rename); else ``rename``, which moves the entry.

    The statuses are the fixed point of :func:`_replay_status`: row k's
    status depends only on earlier rows, so every round settles at least one
    more row, and a round that changes nothing has reached the sequential
    result. The first guess is exact unless some handle is spelled like
    another row's label, so one confirming round is the usual cost.
    """
    entries = listing.select("assignment", "name").distinct()
    spark = work.sparkSession
    shared_dir(spark)
    plan = _one_pass_status(work, entries).checkpoint(eager=True)
    # Each round settles at least one more row, so rows + 1 rounds suffice.
    max_rounds = plan.count() + 1
    for _ in range(max_rounds):
        nxt = _replay_status(plan, entries).checkpoint(eager=True)
        changed = (
            nxt.alias("n")
            .join(plan.alias("o"), ["assignment", "row_key"])
            .where(F.col("n.status") != F.col("o.status"))
            .limit(1)
            .count()
        )
        plan = nxt
        if changed == 0:
            return plan
    raise RuntimeError(f"rename plan did not settle in {max_rounds} rounds")


def purge_plans(listing: DataFrame, plans: DataFrame) -> DataFrame:
    """Directories to delete after the renames, per assignment.

    Renamed folders take their label, which starts with a digit, so they are
    kept; every other directory whose name does not start with a digit is
    listed (hidden folders, other graders' folders, failed renames).
    """
    moved = plans.where(F.col("status") == "rename").select(
        "assignment", F.col("handle").alias("name")
    )
    dirs = listing.where(F.col("is_dir")).select("assignment", "name").distinct()
    return (
        dirs.join(moved, ["assignment", "name"], "left_anti")
        .where(~F.col("name").rlike("^[0-9]"))
        .select("assignment", "name")
    )


def housekeeping(plan: DataFrame, purge: DataFrame) -> DataFrame:
    """One action list: the rename plan's rows and a delete per purged folder."""
    moves = plan.select(
        F.col("status").alias("action"),
        "row_key",
        F.col("handle").alias("source"),
        F.col("label").alias("target"),
    )
    deletes = purge.select(
        F.lit("delete").alias("action"),
        F.lit(None).cast("bigint").alias("row_key"),
        F.col("name").alias("source"),
        F.lit(None).cast("string").alias("target"),
    )
    return moves.unionByName(deletes)


def grader_load(work: DataFrame, plans: DataFrame, graders_by_assignment: DataFrame) -> DataFrame:
    """Per assignment: worklist size and rename, conflict and missing counts."""
    counts = plans.groupBy("assignment").agg(
        F.count(F.lit(1)).alias("n_work"),
        F.count(F.when(F.col("status") == "rename", 1)).alias("n_rename"),
        F.count(F.when(F.col("status") == "conflict", 1)).alias("n_conflict"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("n_missing"),
    )
    return graders_by_assignment.join(counts, "assignment", "left").select(
        "assignment",
        "grader",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_work", "n_rename", "n_conflict", "n_missing"]],
    )


def grader_balance(gradesheet: DataFrame, graders_by_assignment: DataFrame) -> DataFrame:
    """Per grader: sheet rows, share of the sheet, assignments graded, and
    the total worklist rows over those assignments."""
    total = gradesheet.count()
    rows = gradesheet.where(F.col("ta").isNotNull()).groupBy(F.col("ta").alias("grader")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    turns = graders_by_assignment.where(F.col("grader").isNotNull()).groupBy("grader").agg(
        F.count(F.lit(1)).cast("bigint").alias("assignments")
    )
    joined = rows.join(turns, "grader", "left").withColumn(
        "assignments", F.coalesce("assignments", F.lit(0)).cast("bigint")
    )
    share = F.lit(None).cast("double") if total == 0 else F.col("rows").cast("double") / F.lit(float(total))
    return joined.select(
        "grader",
        "rows",
        share.alias("share"),
        "assignments",
        (F.col("rows") * F.col("assignments")).cast("bigint").alias("total_work"),
    )
