"""Remove a student's personal data from every table, and account for it.

A request names a gradesheet row. Its logins are the row's (repaired) login and
all others that the same account has posted under. What belongs to them is
counted per request and table, and left out of new copies of the tables. The
gradesheet row itself stays, emptied, as folder labels count rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import split_tokens
from cohortkit.operators.store import stored
from cohortkit.plans.handles import loose_key
from cohortkit.plans.roster import email_key

TABLES = ["discussion_posts", "roster_responses", "folder_listing", "handle_lists", "gradesheet_rows"]
# A token with the white space before it, or what follows the last one.
_PIECES = r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+\z"


def request_logins(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """``requests(row_key, login)`` with the other logins of the accounts that used these."""
    accounts = posts.select(F.col("user.login").alias("login"), F.col("user.id").alias("id")).where("login is not null and id is not null").distinct()
    own = requests.where("login is not null").select("row_key", "login")
    ids = own.join(accounts, "login").select("row_key", "id").distinct()
    return own.unionByName(ids.join(accounts, "id").select("row_key", "login")).distinct()


class Erasure:
    """What ``requests(row_key, login, label)`` take out of the tables.

    ``removed`` counts rows (tokens, for handle lists) per request and table;
    repeated rows all count, and what two requests share counts for both.
    ``remaining`` has the tables without that data.
    """

    def __init__(self, requests: DataFrame, tables: dict[str, DataFrame]) -> None:
        self.requests, self.tables = stored(requests, "erasure-requests"), tables
        posts, answers = tables["discussion_posts"], tables["roster_responses"]
        self.logins = stored(request_logins(self.requests, posts), "erased-logins")
        names = self.logins.select("row_key", F.col("login").alias("name"))
        labels = self.requests.where("label is not null").select("row_key", F.col("label").alias("name"))
        self.names = stored(names.unionByName(labels).distinct(), "erased-folders")
        # Posts of a deleted account keep the id under which they were fetched with a login before.
        self.deleted = posts.where("user.login is null").groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
        versions = posts.select("post_id", F.col("user.login").alias("login")).join(self.deleted, "post_id", "left_semi")
        self.posts = stored(versions.join(self.logins, "login").select("row_key", "post_id").distinct(), "erased-posts")
        # Survey answers are alike for this purpose if login and address are.
        self.answers = answers.select(loose_key("username").alias("loose"), email_key().alias("address")).groupBy("loose", "address").agg(F.count(F.lit(1)).alias("n"))
        loose = self.logins.select("row_key", loose_key("login").alias("loose")).distinct()
        named = self.answers.join(loose, "loose").select("row_key", "loose", "address", "n")
        addresses = named.where("address is not null").select("row_key", "address").distinct()
        written = self.answers.join(addresses, "address").select("row_key", "loose", "address", "n")
        self.matched = stored(named.unionByName(written).distinct(), "erased-answers")

    def removed(self) -> DataFrame:
        """``(row_key, table_name, removed)``, one row per request and table."""
        per = lambda rows, key: rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        tokens = self.tables["handle_lists"].select(F.explode(split_tokens("handles")).alias("login"))
        parts = {
            "discussion_posts": self.logins.join(per(self.tables["discussion_posts"].select(F.col("user.login").alias("login")), "login"), "login")
            .select("row_key", "n").unionByName(self.posts.join(self.deleted, "post_id").select("row_key", "n")),
            "roster_responses": self.matched.select("row_key", "n"),
            "folder_listing": self.names.join(per(self.tables["folder_listing"], "name"), "name").select("row_key", "n"),
            "handle_lists": self.logins.join(per(tokens, "login"), "login").select("row_key", "n"),
            "gradesheet_rows": self.requests.select("row_key", F.lit(1).cast("long").alias("n")),
        }
        counted = reduce(DataFrame.unionByName, [rows.withColumn("table_name", F.lit(name)) for name, rows in parts.items()])
        every = self.requests.select("row_key", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"), F.lit(0).cast("long").alias("n"))
        return every.unionByName(counted).groupBy("row_key", "table_name").agg(F.sum("n").alias("removed"))

    def left_in(self, tables: dict[str, DataFrame]) -> DataFrame:
        """``(table_name, found)``: logins, labels and addresses of the requests that ``tables`` still hold."""
        tokens = tables["handle_lists"].select(F.explode(split_tokens("handles")))
        places = [
            ("discussion_posts", tables["discussion_posts"].select("user.login"), self.logins.select("login")),
            ("roster_responses", tables["roster_responses"].select(email_key()), self.matched.select("address")),
            ("roster_responses", tables["roster_responses"].select(loose_key("username")), self.logins.select(loose_key("login"))),
            ("folder_listing", tables["folder_listing"].select("name"), self.names.select("name")),
            ("handle_lists", tokens, self.logins.select("login")),
        ]
        found = [rows.toDF("found").join(gone.toDF("found").distinct(), "found", "left_semi").withColumn("table_name", F.lit(name)) for name, rows, gone in places]
        sheet = tables["gradesheet_rows"].join(self.requests, "row_key", "left_semi").where("full_name is not null or github_handle is not null or ta is not null")
        return reduce(DataFrame.unionByName, found).unionByName(sheet.select(F.col("row_key").cast("string").alias("found"), F.lit("gradesheet_rows").alias("table_name")))

    def remaining(self) -> dict[str, DataFrame]:
        """The tables without the removed data; other rows and texts are unchanged."""
        posts, answers, lists, sheet = (self.tables[t] for t in ("discussion_posts", "roster_responses", "handle_lists", "gradesheet_rows"))
        logins = self.logins.select("login").distinct()
        anonymous = F.col("user.login").isNull()
        gone = self.matched.select("loose", "address").distinct()
        same = loose_key("username").eqNullSafe(gone["loose"]) & email_key().eqNullSafe(gone["address"])
        pieces = lists.select("list_id", F.posexplode(F.regexp_extract_all("handles", F.lit(_PIECES), F.lit(0))).alias("pos", "piece"))
        kept = (
            pieces.join(logins, F.regexp_replace("piece", r"^[ \t\r\n]+", "") == F.col("login"), "left_anti")
            .groupBy("list_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda p: p["piece"]), "").alias("kept"))
        )
        asked = self.requests.select("row_key").withColumn("asked", F.lit(True))
        return {
            "discussion_posts": posts.where(~anonymous).join(logins, F.col("user.login") == F.col("login"), "left_anti")
            .unionByName(posts.where(anonymous).join(self.posts, "post_id", "left_anti").select(*posts.columns)),
            "roster_responses": answers.join(gone, same, "left_anti"),
            "folder_listing": self.tables["folder_listing"].join(self.names, "name", "left_anti").select(*self.tables["folder_listing"].columns),
            "handle_lists": lists.join(kept, "list_id", "left").withColumn("handles", F.when(F.col("handles").isNotNull(), F.coalesce("kept", F.lit("")))).select(*lists.columns),
            "gradesheet_rows": sheet.join(asked, "row_key", "left").select("row_key", *[F.when(F.col("asked").isNull(), F.col(c)).alias(c) for c in sheet.columns if c != "row_key"]),
        }
