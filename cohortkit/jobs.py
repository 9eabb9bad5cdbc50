"""Ready-to-run jobs: each takes a session and the folder holding the cohort
tables (``discussion_posts.parquet``, ``workshop_topics.parquet``, ...) and
returns its result as a DataFrame.

Jobs whose purpose includes writing (reports, schedules, manifests, plans)
write to a stable folder under the session's shared checkpoint folder, in
overwrite mode, and return the result read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import config
from cohortkit.functions.text import fill_template as _fill_template
from cohortkit.functions.text import folder_label as _folder_label
from cohortkit.operators.ordinal import positions
from cohortkit.operators.store import stored
from cohortkit.plans import allocation, audits, collection, corrections, erasure, handles, history, participation, posts, records, roster, submissions
from cohortkit.sources import sinks
from cohortkit.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _listed(spark: SparkSession, root: str, with_body: bool = True) -> DataFrame:
    t = _t(spark, root)
    return participation.listed_posts(t.posts, t.topics, with_body)


def _current(spark: SparkSession, root: str, with_body: bool = True) -> DataFrame:
    return posts.current_posts(_t(spark, root).posts, with_body)


def _listed_for_credits(spark: SparkSession, root: str) -> DataFrame:
    """Listed posts for jobs that only ask whether first posts were on time."""
    t = _t(spark, root)
    return participation.listed_posts(posts.without_dated_bodies(t.posts), t.topics)


def _listed_digests(spark: SparkSession, root: str) -> DataFrame:
    """Listed posts with digests of their bodies, for jobs that only tell posts apart."""
    t = _t(spark, root)
    return participation.listed_posts(posts.with_body_digests(t.posts), t.topics)


def _variant(spark: SparkSession, root: str, variant: str) -> DataFrame:
    if variant == "dated":
        return _listed_for_credits(spark, root)
    return _listed_digests(spark, root) if participation.VARIANT_NEEDS_BODY[variant] else _listed(spark, root, with_body=False)


# ---------------------------------------------------------------- reports


def report_dated(spark: SparkSession, root: str) -> DataFrame:
    """Per roster member, topics posted on in time; written as its own CSV."""
    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "dated"), t.roster, "dated")
    return sinks.write_report(rep, config.output_dir(spark, "report_dated", root))


def report_single(spark: SparkSession, root: str) -> DataFrame:
    """Per roster member, topics posted on at all; written as its own CSV."""
    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "single"), t.roster, "single")
    return sinks.write_report(rep, config.output_dir(spark, "report_single", root))


def report_all(spark: SparkSession, root: str) -> DataFrame:
    """Per roster member, distinct posts on listed topics; written as CSV."""
    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "all"), t.roster, "all")
    return sinks.write_report(rep, config.output_dir(spark, "report_all", root))


def report_unlisted(spark: SparkSession, root: str) -> DataFrame:
    """Counts for logins not on the roster; written as CSV."""
    t = _t(spark, root)
    rep = participation.unlisted_report(_variant(spark, root, "single"), t.roster)
    return sinks.write_report(rep, config.output_dir(spark, "report_unlisted", root))


def participation_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The reporting run: all reports and the daily series, each written to
    its own folder. Posts are resolved once (current versions on listed
    topics, and their first posts) into the checkpoint folder, so the five
    writes share that work and an executor loss does not redo it."""
    t = _t(spark, root)
    config.shared_dir(spark)
    listed = _listed_digests(spark, root).checkpoint(eager=True)
    firsts = participation.dated_first_posts(listed, t.posts).checkpoint(eager=True)
    reports = participation.report_run(listed, t.roster, firsts)
    base = config.output_dir(spark, "participation_report_run", root)
    written = {name: sinks.write_report(df, f"{base}/{name}") for name, df in reports.items()}
    return participation.stacked_reports(written)


def participation_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Pooled first posts over listed topics with each login's total."""
    return participation.participation(_listed(spark, root))


def topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's on-time first post per listed topic."""
    return participation.topic_posts(_listed(spark, root))


def daily_contributions(spark: SparkSession, root: str) -> DataFrame:
    """On-time first posts per day, written as a table for the chart."""
    listed = _listed_digests(spark, root)
    daily = participation.daily_contributions(listed, participation.dated_first_posts(listed, _t(spark, root).posts))
    out = config.output_dir(spark, "daily_contributions", root)
    daily.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Credits gained or lost since each topic's report was printed."""
    t = _t(spark, root)
    return corrections.report_corrections(t.posts, t.topics)


def report_variants_compare(spark: SparkSession, root: str) -> DataFrame:
    """Dated, single and all counts side by side per roster member."""
    t = _t(spark, root)
    listed = stored(_listed_digests(spark, root), "listed-posts")
    return participation.variants_compare(listed, t.roster, participation.dated_first_posts(listed, t.posts))


def join_full_roster(spark: SparkSession, root: str) -> DataFrame:
    """Full outer match of participation rows and roster rows."""
    t = _t(spark, root)
    return participation.full_roster_match(_variant(spark, root, "single"), t.roster)


def join_anti_roster(spark: SparkSession, root: str) -> DataFrame:
    """Listed current posts by logins that are not roster handles."""
    t = _t(spark, root)
    return participation.unlisted_posts(_listed(spark, root, with_body=False), t.roster)


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """Report rows (single variant) with their 0-based print position."""
    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "single"), t.roster, "single")
    order = [
        F.col("total_count").desc_nulls_last(),
        F.col("fullname").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("userid").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
    ]
    return positions(rep, order, (), "pos").select("pos", *participation.REPORT_COLUMNS)


def sink_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the single report as NA-null CSV and read it back with positions."""
    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "single"), t.roster, "single")
    out = config.output_dir(spark, "sink_report_csv", root)
    sinks.write_report_csv(rep, out)
    back = sinks.read_report_csv(spark, out, sinks.REPORT_CSV_SCHEMA, ordinal="pos")
    return back.select("pos", *participation.REPORT_COLUMNS)


# ------------------------------------------------------- post operators


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with the author lifted out of the struct."""
    return posts.flatten_posts(_t(spark, root).posts)


def distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Flattened posts without whole-row duplicates."""
    return posts.flatten_posts(_t(spark, root).posts).distinct()


def union_topics(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of the listed topics, stacked, duplicates kept."""
    t = _t(spark, root)
    rows = t.posts.join(t.topics.select("topic"), "topic", "left_semi")
    return posts.flatten_posts(rows, with_id=True).select(
        "topic", "post_id", "username", "userid", "title", "body", "created_at"
    )


def first_post_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The first current post per topic and user, any topic."""
    firsts = posts.first_posts(_current(spark, root))
    return firsts.select("topic", "username", "userid", "post_id", "title", "body", "created_at")


def count_over_user(spark: SparkSession, root: str) -> DataFrame:
    """Each current post with its login's number of current posts."""
    cur = _current(spark, root, with_body=False).select("post_id", "topic", "username")
    return audits.count_over(cur, "username", "total_count")


def count_over_date(spark: SparkSession, root: str) -> DataFrame:
    """Each current post with the number of current posts on its day."""
    cur = _current(spark, root, with_body=False).select("post_id", "date")
    return audits.count_over(cur, "date", "daily_count")


def sort_chronological(spark: SparkSession, root: str) -> DataFrame:
    """Each topic's current posts numbered oldest first."""
    cur = _current(spark, root).select("topic", "post_id", "created_at", "post_ts", "title", "body")
    return audits.chronological(cur).select("topic", "pos", "post_id", "created_at")


def join_topic_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Current posts on listed topics with the topic's cutoff."""
    return _listed(spark, root, with_body=False).select("post_id", "topic", "date", "cutoff")


def filter_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Current posts on listed topics dated on or before the cutoff."""
    return (
        _listed(spark, root, with_body=False)
        .where(posts.on_time("date", "cutoff"))
        .select("post_id", "topic", "date", "cutoff")
    )


def post_date(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row's calendar date and UTC time from its creation text."""
    from cohortkit.functions.dates import post_date as _date, post_time as _time

    return _t(spark, root).posts.select(
        "post_id", "created_at", _date("created_at").alias("date"), _time("created_at").alias("created_ts")
    )


def fill_template(spark: SparkSession, root: str) -> DataFrame:
    """Each listed topic's post-source address."""
    return _t(spark, root).topics.select(
        "topic",
        _fill_template(config.POST_SOURCE_TEMPLATE, config.POST_SOURCE_TOKEN, F.col("topic")).alias("url"),
    )


# ---------------------------------------------------------------- audits


def late_post_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dated topic: first posts on time, late, undated; distinct users."""
    t = _t(spark, root)
    return audits.late_post_audit(posts.current_posts(posts.without_dated_bodies(t.posts)), t.topics)


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per dated topic: on-time first posts that landed after the cutoff day."""
    t = _t(spark, root)
    return audits.late_arrivals(posts.current_posts(posts.with_body_digests(t.posts)), t.topics, t.posts)


def late_rewrites(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose text was written or replaced only after the deadline."""
    return history.late_rewrites(_listed_digests(spark, root), _t(spark, root).posts)


def roster_coverage_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per listed topic: share of named roster handles that posted in time."""
    t = _t(spark, root)
    return audits.roster_coverage(_listed_for_credits(spark, root), t.topics, t.roster)


def missing_posts_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Each named handle and dated topic without an on-time first post."""
    t = _t(spark, root)
    return audits.missing_posts(_listed_for_credits(spark, root), t.topics, t.roster)


def unlisted_login_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries that loosely match an unlisted poster's login."""
    t = _t(spark, root)
    return audits.login_candidates(_listed(spark, root, with_body=False), t.roster)


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Logins grouped by shared user id or shared roster email."""
    t = _t(spark, root)
    return audits.identity_clusters(t.posts, t.roster)


def renamed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Accounts seen under two or more logins."""
    return audits.renamed_logins(_current(spark, root, with_body=False))


def top_posters(spark: SparkSession, root: str) -> DataFrame:
    """The most active logins on listed topics."""
    return audits.top_posters(_listed(spark, root, with_body=False), config.TOP_POSTERS_K)


def approx_distinct_posters_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting logins per topic."""
    return audits.distinct_posters(_t(spark, root).posts)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of body length per listed topic."""
    t = _t(spark, root)
    lengths = t.posts.withColumn("body", F.char_length("body"))
    return audits.body_length_quantiles(participation.listed_posts(lengths, t.topics))


# ---------------------------------------------------------------- roster


def ingest_roster(spark: SparkSession, root: str) -> DataFrame:
    """Clean roster table of handle, full name and email, written out."""
    table = roster.roster_table(_t(spark, root).roster)
    out = config.output_dir(spark, "ingest_roster", root)
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Responses with both a handle and a name after cleaning."""
    return roster.complete_responses(_t(spark, root).roster)


def roster_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current roster entry per handle, merged into a keyed table."""
    from cohortkit.sources import upsert

    out = config.output_dir(spark, "roster_upsert", root)
    upsert.merge_latest(
        spark,
        roster.clean_roster(_t(spark, root).roster),
        out,
        keys=["username"],
        order=["submitted_at", "fullname", "email"],
    )
    return upsert.read_latest(spark, out).select("username", "fullname", "email", "submitted_at")


# ------------------------------------------------------------ allocation


def slot_load(spark: SparkSession, root: str) -> DataFrame:
    """Members per slot, floor and remainder, per course."""
    t = _t(spark, root)
    return allocation.slot_load(t.members, t.slots).select(
        "course", "n_members", "n_slots", "ratio", "remainder"
    )


def check_overload(spark: SparkSession, root: str) -> DataFrame:
    """Courses whose floor ratio exceeds the limit."""
    t = _t(spark, root)
    return allocation.overloaded(allocation.slot_load(t.members, t.slots))


def check_underuse(spark: SparkSession, root: str) -> DataFrame:
    """Courses with fewer than half the limit per slot."""
    t = _t(spark, root)
    return allocation.underused(allocation.slot_load(t.members, t.slots))


def seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable pseudo-random order of each course's members."""
    t = _t(spark, root)
    return allocation.shuffled_positions(t.members).select("course", "member_id", "pos")


def round_robin(spark: SparkSession, root: str) -> DataFrame:
    """Members dealt to their course's k groups in recorded order."""
    t = _t(spark, root)
    return allocation.round_robin(t.members, t.slots)


def join_slots_reversed(spark: SparkSession, root: str) -> DataFrame:
    """Dealt groups paired with slot k-1-g and its date."""
    t = _t(spark, root)
    return allocation.slots_reversed(t.members, t.slots)


def assign_slots(spark: SparkSession, root: str) -> DataFrame:
    """The seeded schedule, with one text file per course.

    The text files are in the folder ``files``. Beside the schedule's own table, ``rejected`` lists every course that got
    none, with the reason, and ``warned`` the courses with few members per slot.
    """
    t = _t(spark, root)
    sched, rejected, warned = allocation.check_and_schedule(t.members, t.slots)
    out = config.output_dir(spark, "assign_slots", root)
    sinks.write_schedule_text(sched, f"{out}/files")
    for name, rows in (("table", sched), ("rejected", rejected), ("warned", warned)):
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/table").select(*allocation.SCHEDULE_COLUMNS)


def replay_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule dealt in recorded order (ascending member_id)."""
    t = _t(spark, root)
    return allocation.schedule(t.members, t.slots, seed=None)


def schedule_line(spark: SparkSession, root: str) -> DataFrame:
    """Published line of each member of the recorded-order schedule."""
    t = _t(spark, root)
    return allocation.schedule_lines(allocation.schedule(t.members, t.slots, seed=None))


def sink_schedule_text(spark: SparkSession, root: str) -> DataFrame:
    """Write each course's schedule text file and read the lines back."""
    t = _t(spark, root)
    sched = allocation.schedule(t.members, t.slots, seed=None)
    out = config.output_dir(spark, "sink_schedule_text", root)
    sinks.write_schedule_text(sched, out)
    return sinks.read_schedule_text(spark, out)


# ----------------------------------------------------------- submissions


def ingest_gradesheet(spark: SparkSession, root: str) -> DataFrame:
    """Gradesheet with its gap-free sheet index, written out."""
    g = submissions.indexed_gradesheet(_t(spark, root).gradesheet).select(
        "row_key", "idx", "full_name", F.col("github_handle").alias("handle"), F.col("ta").alias("grader")
    )
    out = config.output_dir(spark, "ingest_gradesheet", root)
    g.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def gradesheet_handles(spark: SparkSession, root: str) -> DataFrame:
    """Gradesheet logins that match nothing, repaired where it is clear which one is meant.

    The repaired sheet is written in its old row order, and the rows that a person
    must settle as a table of their own, ``to_settle``.
    """
    t = _t(spark, root)
    out = config.output_dir(spark, "gradesheet_handles", root)
    handles.repaired_handles(t.gradesheet, t.roster, t.posts, t.listing).orderBy("row_key").write.mode("overwrite").parquet(f"{out}/sheet")
    sheet = spark.read.parquet(f"{out}/sheet")
    sheet.where("status in ('unsure', 'open')").write.mode("overwrite").parquet(f"{out}/to_settle")
    return sheet


def erase_students(spark: SparkSession, root: str, requests: Column) -> DataFrame:
    """Personal data removed on request, counted per gradesheet row and table.

    ``requests`` is a condition that the requesting students' gradesheet rows meet. All five tables are written without the removed data, then searched for it
    again; what is found fails the job. ``to_settle`` has the requests whose login
    is unclear, for a person to look at.
    """
    t = _t(spark, root)
    sheet = handles.repaired_handles(t.gradesheet, t.roster, t.posts, t.listing).where(requests)
    labels = submissions.labelled_gradesheet(t.gradesheet).select("row_key", "label")
    named = sheet.join(labels, "row_key").select("row_key", F.col("new_handle").alias("login"), "label", "status")
    work = erasure.Erasure(named, {name: getattr(t, name) for name in erasure.TABLES})
    out = config.output_dir(spark, "erase_students", root)
    work.removed().write.mode("overwrite").parquet(f"{out}/removed")
    for name, rows in work.remaining().items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    work.requests.where("status in ('unsure', 'open')").write.mode("overwrite").parquet(f"{out}/to_settle")
    written = {name: getattr(_t(spark, out), name) for name in erasure.TABLES}
    left = work.left_in(written)
    if not left.isEmpty():
        raise RuntimeError(f"personal data left in {sorted(r['table_name'] for r in left.select('table_name').distinct().collect())}")
    return spark.read.parquet(f"{out}/removed")


def folder_label(spark: SparkSession, root: str) -> DataFrame:
    """Each gradesheet row's folder label."""
    g = submissions.indexed_gradesheet(_t(spark, root).gradesheet)
    return g.select("row_key", _folder_label("idx", "full_name").alias("label"))


def row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries numbered 0..n-1 by (assignment, name)."""
    listing = _t(spark, root).listing.select("assignment", "name")
    return positions(listing, [F.col("assignment").asc(), F.col("name").asc()], (), "pos")


def _graders(spark: SparkSession, root: str):
    return submissions.graders(_t(spark, root).gradesheet)


def grader_rotation(spark: SparkSession, root: str) -> DataFrame:
    """The grader of each assignment number in the listing."""
    odd, even = _graders(spark, root)
    return submissions.rotation(_t(spark, root).listing, odd, even)


def filter_grader(spark: SparkSession, root: str) -> DataFrame:
    """Gradesheet rows of the busiest grader."""
    odd, _ = _graders(spark, root)
    return submissions.for_grader(_t(spark, root).gradesheet, odd)


def grading_worklist(spark: SparkSession, root: str, assignment: int = config.DEFAULT_ASSIGNMENT) -> DataFrame:
    """The labelled rows that this assignment's grader must grade."""
    t = _t(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    labelled = submissions.labelled_gradesheet(t.gradesheet)
    return submissions.worklist(labelled, submissions.grader_of(assignment, odd, even))


def _plan(spark: SparkSession, root: str, assignment: int):
    t = _t(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    grader = submissions.grader_of(assignment, odd, even)
    labelled = submissions.labelled_gradesheet(t.gradesheet)
    work = submissions.worklist(labelled, grader).withColumn("assignment", F.lit(assignment))
    listing = t.listing.where(F.col("assignment") == assignment)
    plan = submissions.rename_plans(work, listing)
    return work, plan, listing


def rename_plan(spark: SparkSession, root: str, assignment: int = config.DEFAULT_ASSIGNMENT) -> DataFrame:
    """Planned folder moves from login to label, with a status each."""
    _, plan, _ = _plan(spark, root, assignment)
    return plan.select("row_key", "handle", "label", "status")


def purge_plan(spark: SparkSession, root: str, assignment: int = config.DEFAULT_ASSIGNMENT) -> DataFrame:
    """Directories left to delete after the renames."""
    _, plan, listing = _plan(spark, root, assignment)
    return submissions.purge_plans(listing, plan)


def submission_housekeeping(spark: SparkSession, root: str, assignment: int = config.DEFAULT_ASSIGNMENT) -> DataFrame:
    """Worklist, rename plan and purge plan as one action list, each written."""
    work, plan, listing = _plan(spark, root, assignment)
    purge = submissions.purge_plans(listing, plan)
    out = config.output_dir(spark, "submission_housekeeping", root)
    work.write.mode("overwrite").parquet(f"{out}/worklist")
    plan.write.mode("overwrite").parquet(f"{out}/rename_plan")
    purge.write.mode("overwrite").parquet(f"{out}/purge_plan")
    return submissions.housekeeping(spark.read.parquet(f"{out}/rename_plan"), spark.read.parquet(f"{out}/purge_plan"))


def grader_load(spark: SparkSession, root: str) -> DataFrame:
    """Per assignment: the grader's worklist size and rename outcomes."""
    t = _t(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    by_assignment = submissions.rotation(t.listing, odd, even)
    labelled = submissions.labelled_gradesheet(t.gradesheet)
    work = submissions.worklists(labelled, by_assignment)
    plans = submissions.rename_plans(work, t.listing)
    return submissions.grader_load(work, plans, by_assignment)


def purge_review(spark: SparkSession, root: str) -> DataFrame:
    """Whose work each folder holds that the purge of any assignment would delete."""
    t = _t(spark, root)
    by_assignment = submissions.rotation(t.listing, *submissions.graders(t.gradesheet))
    work = submissions.worklists(submissions.labelled_gradesheet(t.gradesheet), by_assignment)
    purge = submissions.purge_plans(t.listing, submissions.rename_plans(work, t.listing))
    return records.purge_review(purge, t.gradesheet, by_assignment)


def submission_ledger(spark: SparkSession, root: str) -> DataFrame:
    """For every student and assignment, whether a submission is in the store."""
    t = _t(spark, root)
    return records.submission_ledger(submissions.labelled_gradesheet(t.gradesheet), t.listing)


def term_record(spark: SparkSession, root: str) -> DataFrame:
    """Per student, topics discussed in time and assignments handed in, for the final grade."""
    t = _t(spark, root)
    current = stored(posts.current_posts(posts.without_dated_bodies(t.posts)), "current-posts")
    firsts = participation.dated_first_posts(posts.on_listed_topics(current, t.topics))
    on_time = firsts.where("on_time and username is not null").select("username", "topic").distinct()
    topics = records.topics_by_handle(t.gradesheet, current.select("username", "userid"), on_time)
    return records.term_record(t.gradesheet, submission_ledger(spark, root), topics)


# ------------------------------------------------------------ collection


def split_handles(spark: SparkSession, root: str) -> DataFrame:
    """One row per handle token of each list."""
    return collection.tokens(_t(spark, root).handle_lists).select("list_id", "assignment", "pos", "handle")


def submission_url(spark: SparkSession, root: str) -> DataFrame:
    """Repository address of each listed handle."""
    return collection.urls(_t(spark, root).handle_lists)


def collection_run(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of every listed handle; pending handles written for the collector."""
    t = _t(spark, root)
    m = collection.manifest(t.handle_lists, t.listing)
    out = config.output_dir(spark, "collection_run", root)
    m.write.mode("overwrite").parquet(f"{out}/manifest")
    written = spark.read.parquet(f"{out}/manifest")
    written.where(F.col("status") == "pending").select("assignment", "handle", "url").write.mode(
        "overwrite"
    ).parquet(f"{out}/to_collect")
    return written


def collection_manifest(spark: SparkSession, root: str, assignment: int = config.DEFAULT_COLLECTION_ASSIGNMENT) -> DataFrame:
    """Manifest of one assignment's distinct listed handles."""
    t = _t(spark, root)
    lists = t.handle_lists.where(F.col("assignment") == assignment)
    listing = t.listing.where(F.col("assignment") == assignment)
    return collection.manifest(lists, listing).select("handle", "url", "status")


def pending_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Listed handles with no collected folder yet."""
    t = _t(spark, root)
    return collection.pending(t.handle_lists, t.listing)


def collection_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per assignment: distinct handles listed, collected and pending."""
    t = _t(spark, root)
    return collection.progress(t.handle_lists, t.listing)


# ---------------------------------------------------------------- ingest


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed current posts table (partitioned by topic) and quarantine, rewritten."""
    from cohortkit.plans import ingest

    out = config.output_dir(spark, "ingest_posts", root)
    ingest.ingest_posts(_t(spark, root).posts, f"{out}/posts", f"{out}/quarantine")
    return ingest.read_posts_table(spark, f"{out}/posts")


def post_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each post with the time in which it was current, written as a table.

    Rows that land later are added with :func:`cohortkit.plans.history.extended_history`.
    """
    out = config.output_dir(spark, "post_history", root)
    history.post_history(_t(spark, root).posts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------- column operators


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The single report's rows projected to the printed columns, in order."""
    from cohortkit.operators.columns import project

    t = _t(spark, root)
    rep = participation.roster_report(_variant(spark, root, "single"), t.roster, "single")
    return project(rep, ["username", "fullname", "total_count"])


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row distinct of the flattened landed posts (nulls compare equal)."""
    return distinct_posts(spark, root)


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Gradesheet rows with derived label and grader columns (native expressions)."""
    from cohortkit.functions.text import grader_for
    from cohortkit.operators.columns import derive

    t = _t(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    sheet = submissions.indexed_gradesheet(t.gradesheet)
    out = derive(
        sheet,
        label=lambda d: _folder_label(d["idx"], d["full_name"]),
        odd_grader=lambda d: grader_for(F.lit(1), odd, even),
        handle=lambda d: d["github_handle"],
    )
    return out.select("row_key", "idx", "label", "handle", "odd_grader")


def handle_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Listed handles that match a gradesheet handle only loosely."""
    t = _t(spark, root)
    return collection.handle_reconciliation(t.handle_lists, t.gradesheet)


def grader_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per grader: sheet rows, share, assignments graded, total worklist rows."""
    t = _t(spark, root)
    odd, even = submissions.graders(t.gradesheet)
    return submissions.grader_balance(t.gradesheet, submissions.rotation(t.listing, odd, even))


def posts_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Per listed topic and week: current posts and first-time posters."""
    return audits.posts_per_week(_listed(spark, root, with_body=False))
