"""What each student handed in and discussed, and whose work a purge would delete.

A submission counts whether its folder still has the student's login as its
name or already the grading label, so renamed folders aren't taken for missing
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import label_name, trim_white
from cohortkit.plans.collection import collected_dirs

# A number and two underscores, as a grading label begins.
LABEL_NUMBER = r"^[0-9]+__"
STATUSES = ("collected", "labelled", "unsure")


def submission_ledger(labelled: DataFrame, listing: DataFrame) -> DataFrame:
    """(row_key, assignment, status, folder) for every sheet row and assignment.

    ``labelled`` is the gradesheet with its labels. ``collected``: a directory
    is named exactly like the handle; ``labelled``: one is named like the
    label; ``unsure``: one has the student's name after another number that is
    nobody's label now (the bytewise smallest, if several); else ``missing``.
    """
    dirs = collected_dirs(listing).withColumnRenamed("name", "folder")
    sheet = labelled.select("row_key", "github_handle", "label", label_name("full_name").alias("clean"))
    # One folder per name and assignment, so that namesakes don't multiply rows.
    outdated = (
        dirs.where(F.col("folder").rlike(LABEL_NUMBER))
        .join(sheet.select(F.col("label").alias("folder")), "folder", "left_anti")
        .groupBy("assignment", F.regexp_replace("folder", LABEL_NUMBER, "").alias("clean"))
        .agg(F.min("folder").alias("folder"))
    )

    def found(folders: DataFrame, rank: int, same: Column) -> DataFrame:
        return sheet.join(folders, same).select("row_key", "assignment", F.struct(F.lit(rank).alias("rank"), "folder").alias("found"))

    matches = (
        found(dirs, 0, sheet["github_handle"] == dirs["folder"])
        .unionByName(found(dirs, 1, sheet["label"] == dirs["folder"]))
        .unionByName(found(outdated, 2, sheet["clean"] == outdated["clean"]))
        .groupBy("row_key", "assignment")
        .agg(F.min("found").alias("found"))
    )
    status = F.get(F.array(*map(F.lit, STATUSES)), F.col("found.rank"))
    return (
        sheet.select("row_key")
        .crossJoin(listing.select("assignment").distinct())
        .join(matches, ["row_key", "assignment"], "left")
        .select("row_key", "assignment", F.coalesce(status, F.lit("missing")).alias("status"), F.col("found.folder").alias("folder"))
    )


def topics_by_handle(handles: DataFrame, authors: DataFrame, on_time: DataFrame) -> DataFrame:
    """(github_handle, topics_in_time) for handles with any on-time topic.

    ``authors(username, userid)`` are those of current posts and
    ``on_time(username, topic)`` the topics on which a login's first post was
    on time. A handle also gets the topics of logins that share a user id with
    it. Topics are gathered per user id first, so an id with many logins sends
    on each topic once.
    """
    handles = handles.select("github_handle").where("github_handle is not null").distinct()
    ids = authors.where("username is not null and userid is not null").distinct()
    by_id = on_time.join(ids, "username").select("userid", "topic").distinct()
    own = handles.join(on_time, F.col("github_handle") == F.col("username")).select("github_handle", "topic")
    shared = handles.join(ids, F.col("github_handle") == F.col("username")).join(by_id, "userid").select("github_handle", "topic")
    return own.unionByName(shared).distinct().groupBy("github_handle").agg(F.count(F.lit(1)).alias("topics_in_time"))


def term_record(gradesheet: DataFrame, ledger: DataFrame, topics: DataFrame) -> DataFrame:
    """Per sheet row: topics discussed in time, assignments handed in, and unsure ones.

    Topics are null where there is no handle to look for.
    """
    count = lambda *statuses: F.count(F.when(F.col("status").isin(*statuses), 1))
    work = ledger.groupBy("row_key").agg(count("collected", "labelled").alias("handed_in"), count("unsure").alias("unsure"))
    return (
        gradesheet.join(work, "row_key", "left")
        .join(topics, "github_handle", "left")
        .select(
            "row_key",
            "full_name",
            "github_handle",
            F.when(F.col("github_handle").isNotNull(), F.coalesce("topics_in_time", F.lit(0))).cast("bigint").alias("topics_in_time"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("handed_in", "unsure")],
        )
    )


def purge_review(purge: DataFrame, gradesheet: DataFrame, graders_by_assignment: DataFrame) -> DataFrame:
    """Whose work each folder in ``purge(assignment, name)`` holds.

    Owners are the sheet rows with exactly that handle (``found`` is
    ``exact``), else those whose handle is the same without outer white space,
    a leading ``@`` and case (``loose``), else none. ``own`` marks folders of
    students whom the assignment's grader still has to grade.
    """

    def owners(key: Column, name: str) -> DataFrame:
        rows = gradesheet.where("github_handle is not null").groupBy(key.alias(f"{name}_key"))
        return rows.agg(F.struct(F.min("row_key").alias("row_key"), F.collect_set("ta").alias("graders")).alias(name))

    loose = lambda c: F.lower(F.regexp_replace(trim_white(c), "^@", ""))
    owner = F.coalesce("exact", "loose")
    return (
        purge.join(owners(F.col("github_handle"), "exact"), F.col("name") == F.col("exact_key"), "left")
        .join(owners(loose("github_handle"), "loose"), loose("name") == F.col("loose_key"), "left")
        .join(graders_by_assignment, "assignment", "left")
        .select(
            "assignment",
            "name",
            F.when(F.col("exact").isNotNull(), "exact").when(F.col("loose").isNotNull(), "loose").otherwise("none").alias("found"),
            owner["row_key"].alias("row_key"),
            F.coalesce(F.array_contains(owner["graders"], F.col("grader")), F.lit(False)).alias("own"),
        )
    )
