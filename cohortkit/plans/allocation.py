"""Balanced, repeatable allocation of course members to dated slots.

Per course, n members are dealt round robin into k slots: position p goes to
group ``p mod k`` at seat ``p div k``, and group g takes slot ``k-1-g``, so
later slots get the extra members. Positions come from a seeded pseudo-random
order (or a recorded order, to reproduce a published schedule). A course is
rejected when it has no slots or when ``n div k`` exceeds the capacity limit;
the check uses the floor, so 20 members in 3 slots pass a limit of 6.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import SHUFFLE_SEED, SLOT_LIMIT
from cohortkit.functions.dates import slot_date
from cohortkit.functions.text import schedule_line
from cohortkit.operators.ordinal import positions
from cohortkit.operators.shuffle import deal, seeded_order
from cohortkit.operators.store import stored


SCHEDULE_COLUMNS = ["course", "slot_idx", "slot_date", "seat", "member_id", "name"]


def slot_load(members: DataFrame, slots: DataFrame) -> DataFrame:
    """Per course in either table: members, slots, floor ratio and remainder.

    Ratio and remainder are null for a course without slots.
    """
    n = members.groupBy("course").agg(F.count(F.lit(1)).alias("n"))
    k = slots.groupBy("course").agg(F.count(F.lit(1)).alias("k"))
    both = n.join(k, "course", "full")
    nn = F.coalesce("n", F.lit(0)).cast("bigint")
    kk = F.coalesce("k", F.lit(0)).cast("bigint")
    return both.select(
        "course",
        nn.alias("n_members"),
        kk.alias("n_slots"),
        F.when(kk > 0, F.floor(nn / kk)).cast("bigint").alias("ratio"),
        F.when(kk > 0, F.pmod(nn, kk)).cast("bigint").alias("remainder"),
    )


def overloaded(load: DataFrame, limit: int = SLOT_LIMIT) -> DataFrame:
    """Courses whose floor members-per-slot exceeds the limit (blocking)."""
    return load.select("course", "ratio", (F.col("ratio") > F.lit(limit)).alias("overloaded"))


def underused(load: DataFrame, limit: int = SLOT_LIMIT) -> DataFrame:
    """Courses with fewer than half the limit per slot (a warning only)."""
    return load.select("course", "ratio", (F.col("ratio") < F.lit(limit // 2)).alias("underused"))


def schedulable(load: DataFrame, limit: int = SLOT_LIMIT) -> DataFrame:
    """Courses that can be scheduled: with slots and within the limit."""
    return load.where((F.col("n_slots") > 0) & (F.col("ratio") <= F.lit(limit))).select(
        "course", F.col("n_slots").alias("k")
    )


def rejections(load: DataFrame, limit: int = SLOT_LIMIT) -> DataFrame:
    """Courses that get no schedule, with the reason."""
    reason = (
        F.when(F.col("n_slots") == 0, F.lit("no slots"))
        .when(F.col("ratio") > F.lit(limit), F.concat(F.lit("more than "), F.lit(str(limit)), F.lit(" members per slot")))
    )
    return load.select("course", "n_members", "n_slots", "ratio", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def warnings(load: DataFrame, limit: int = SLOT_LIMIT) -> DataFrame:
    """Schedulable courses with fewer than half the limit per slot."""
    return load.where(
        (F.col("n_slots") > 0) & (F.col("ratio") <= F.lit(limit)) & (F.col("ratio") < F.lit(limit // 2))
    ).select("course", "n_members", "n_slots", "ratio")


def dated_slots(slots: DataFrame) -> DataFrame:
    """Slots with their dates parsed from ``MM-dd-yyyy``."""
    return slots.select("course", "slot_idx", slot_date("slot_date").alias("slot_date")).distinct()


def recorded_positions(members: DataFrame) -> DataFrame:
    """Positions in the recorded order: ascending member_id per course."""
    return positions(members, [F.col("member_id").asc()], ["course"], "pos")


def shuffled_positions(members: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Positions in a seeded pseudo-random order per course."""
    return seeded_order(members, "member_id", seed, ["course"], "pos")


def dealt(positioned: DataFrame, courses: DataFrame) -> DataFrame:
    """Round-robin groups for members of courses with ``k`` slots."""
    grp, seat = deal("pos", "k")
    return positioned.join(courses, "course", "inner").select(
        "course", "member_id", "name", "k", "pos", grp.alias("grp"), seat.alias("seat")
    )


def place(dealt_rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Give group g the slot ``k-1-g`` and its date."""
    with_idx = dealt_rows.withColumn("slot_idx", (F.col("k") - 1 - F.col("grp")).cast("int"))
    return with_idx.join(dated_slots(slots), ["course", "slot_idx"], "left")


def schedule(
    members: DataFrame,
    slots: DataFrame,
    limit: int = SLOT_LIMIT,
    seed: int | None = SHUFFLE_SEED,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """The schedule of every acceptable course: one row per member.

    ``seed=None`` deals in the recorded order (ascending member_id).
    ``order_by`` deals in any other order instead; end it with a unique column.
    """
    load = slot_load(members, slots)
    ok = schedulable(load, limit)
    members_ok = members.join(ok.select("course"), "course", "left_semi")
    if order_by is not None:
        pos = positions(members_ok, order_by, ["course"], "pos")
    else:
        pos = recorded_positions(members_ok) if seed is None else shuffled_positions(members_ok, seed)
    return place(dealt(pos, ok), slots).select(*SCHEDULE_COLUMNS)


def reschedule(
    saved: DataFrame, slots: DataFrame, cancelled: DataFrame, limit: int = SLOT_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Deal a saved schedule again without its ``cancelled(course, slot_idx)`` dates.

    ``slots`` are those the schedule was made with. Members keep the order in
    which they were dealt, which their slot and seat tell, so nothing is drawn
    anew. Returns the new schedule, with each member's ``old_date``, and the
    courses that cannot be rescheduled, with the reason.
    """
    k = slots.groupBy("course").agg(F.count(F.lit(1)).alias("k"))
    order = saved.join(k, "course").select(
        "course", "member_id", "name", F.col("slot_date").alias("old_date"), (F.col("seat") * F.col("k") + F.col("k") - 1 - F.col("slot_idx")).alias("pos")
    )
    left = slots.join(cancelled, ["course", "slot_idx"], "left_anti")
    load = slot_load(saved, left).where("n_members > 0")
    dates = dated_slots(left).withColumn("place", F.row_number().over(Window.partitionBy("course").orderBy("slot_idx")) - 1)
    group, seat = deal("pos", "k")
    dealt_again = order.join(schedulable(load, limit), "course").withColumn("place", F.col("k") - 1 - group).withColumn("seat", seat)
    return (
        dealt_again.join(dates, ["course", "place"]).select("course", "member_id", "name", "old_date", "slot_idx", "slot_date", "seat"),
        rejections(load, limit),
    )


def fit_newcomers(
    saved: DataFrame, members: DataFrame, slots: DataFrame, limit: int = SLOT_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """A saved schedule for the ``members`` that a course has now, without moving anyone.

    Members of the saved schedule keep their slot, and those who are gone free
    theirs. Newcomers come in order of member_id, and each takes the slot with the
    fewest members at that moment, the later one if tied. Taken one after another
    they fill the lowest levels first, so all places that could be taken are listed
    by level and dealt in that order at once.

    Returns the schedule with a flag ``joined``, and the courses with newcomers that
    can't take them, with the reason. A course without a saved schedule gets none.
    """
    places = saved.select("course", "member_id", "slot_idx")
    load = slot_load(members, slots).where("n_members > 0").join(saved.select("course").distinct().withColumn("saved", F.lit(True)), "course", "left")
    reason = (
        F.when(F.col("saved").isNull(), "no saved schedule")
        .when(F.col("n_slots") == 0, "no slots")
        .when(F.col("ratio") > limit, f"more than {limit} members per slot")
    )
    load = stored(load.select("course", "n_members", "n_slots", reason.alias("reason")), "slot-load")
    now = members.select("course", "member_id", "name").join(places, ["course", "member_id"], "left")
    open_courses = load.where("reason is null").select("course", F.floor((F.col("n_members") - 1) / F.col("n_slots")).alias("top"))
    taken = stored(now.join(open_courses.select("course"), "course", "left_semi"), "kept-places")
    counts = taken.where("slot_idx is not null").groupBy("course", "slot_idx").agg(F.count(F.lit(1)).alias("level"))
    room = (
        slots.select("course", "slot_idx").join(open_courses, "course").join(counts, ["course", "slot_idx"], "left")
        .withColumn("level", F.coalesce("level", F.lit(0))).where("level <= top")
        .withColumn("level", F.explode(F.sequence("level", "top")))
    )
    by_level = Window.partitionBy("course").orderBy("level", F.desc("slot_idx"))
    by_id = Window.partitionBy("course").orderBy("member_id")
    free = room.select("course", F.col("slot_idx").alias("free_idx"), F.row_number().over(by_level).alias("turn"))
    new = taken.where("slot_idx is null").drop("slot_idx").withColumn("turn", F.row_number().over(by_id)).join(free, ["course", "turn"])
    placed = taken.where("slot_idx is not null").withColumn("joined", F.lit(False)).unionByName(
        new.select("course", "member_id", "name", F.col("free_idx").alias("slot_idx"), F.lit(True).alias("joined"))
    )
    schedule = placed.join(dated_slots(slots), ["course", "slot_idx"]).select("course", "member_id", "name", "slot_idx", "slot_date", "joined")
    newcomers = now.where("slot_idx is null").groupBy("course").agg(F.count(F.lit(1)).alias("newcomers"))
    return schedule, load.where("reason is not null").join(newcomers, "course")


def round_robin(members: DataFrame, slots: DataFrame) -> DataFrame:
    """Members in recorded order dealt to the k groups of their course."""
    k = slots.groupBy("course").agg(F.count(F.lit(1)).alias("k")).where("k >= 1")
    members_ok = members.join(k.select("course"), "course", "left_semi")
    return dealt(recorded_positions(members_ok), k).select("course", "member_id", "grp", "seat")


def slots_reversed(members: DataFrame, slots: DataFrame) -> DataFrame:
    """Round-robin groups paired with slot ``k-1-g`` and its date."""
    k = slots.groupBy("course").agg(F.count(F.lit(1)).alias("k")).where("k >= 1")
    members_ok = members.join(k.select("course"), "course", "left_semi")
    placed = place(dealt(recorded_positions(members_ok), k), slots)
    return placed.select("course", "member_id", "slot_idx", "slot_date")


def schedule_lines(sched: DataFrame) -> DataFrame:
    """The published line ``MM-dd-yyyy : name`` of each scheduled member."""
    return sched.select("member_id", schedule_line("slot_date", "name").alias("line"))


def check_and_schedule(
    members: DataFrame, slots: DataFrame, limit: int = SLOT_LIMIT, seed: int | None = SHUFFLE_SEED
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Schedule with its checks: (schedule, rejected courses with the reason, warned courses)."""
    load = slot_load(members, slots)
    return schedule(members, slots, limit, seed), rejections(load, limit), warnings(load, limit)
