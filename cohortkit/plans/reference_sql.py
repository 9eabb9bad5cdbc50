"""Reference SQL (DuckDB dialect) stating what each query returns.

Each statement reads the cohort tables registered as views under their own
names and is written the long way round — window functions, whole-row
DISTINCT — so that it checks the shorter Spark plans rather than repeating
them. Queries whose answer is open (sketch estimates, seeded orders) or that
read written files have no entry here; their tests check laws instead.
"""

from __future__ import annotations

_WS = r"[ \t\n\r\f\x0B]"


def _clean(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


_TS_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z"

_POST_TIME_AND_DATE = f"""
         CASE WHEN regexp_full_match(created_at, '{_TS_SHAPE}') AND left(created_at, 4) <> '0000'
              THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS post_ts,
         CASE WHEN regexp_full_match(left(created_at, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left(created_at, 4) <> '0000'
              THEN CAST(try_strptime(left(created_at, 10), '%Y-%m-%d') AS DATE) END AS date"""

# The best version of a post comes first.
_BEST_VERSION = """
      ORDER BY updated_at DESC, fetched_at DESC, topic DESC NULLS LAST,
               "user".login DESC NULLS LAST, "user".id DESC NULLS LAST, created_at DESC NULLS LAST,
               title DESC NULLS LAST, body DESC NULLS LAST"""

# Current version of each post, flattened, with parsed time and text date.
CURRENT_POSTS = f"""
cur AS (
  SELECT post_id, topic, "user".login AS username, "user".id AS userid,
         title, body, created_at, updated_at, fetched_at, {_POST_TIME_AND_DATE}
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY post_id {_BEST_VERSION}) AS rn
    FROM discussion_posts)
  WHERE rn = 1
)"""

LISTED = """
listed AS (SELECT c.*, t.cutoff FROM cur c JOIN workshop_topics t ON c.topic = t.topic)"""

FIRST_POSTS = """
fp AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (
      PARTITION BY topic, username, userid
      ORDER BY post_ts ASC NULLS LAST, title ASC, body ASC NULLS LAST, post_id ASC) AS rn2
    FROM listed l)
  WHERE rn2 = 1
)"""

ROSTER = f"""
roster AS (
  SELECT * FROM (
    SELECT {_clean('username')} AS username, {_clean('fullname')} AS fullname, email, submitted_at
    FROM roster_responses)
  WHERE username IS NOT NULL
)"""

ON_TIME = "(cutoff IS NULL OR coalesce(date <= cutoff, false))"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _units(variant: str) -> str:
    if variant == "dated":
        return f"units AS (SELECT topic, username, userid FROM fp WHERE {ON_TIME})"
    if variant == "single":
        return "units AS (SELECT DISTINCT topic, username, userid FROM listed)"
    return "units AS (SELECT DISTINCT topic, username, userid, title, body, created_at FROM listed)"


_ACTIVITY = """
activity AS (
  SELECT DISTINCT username, userid, CAST(sum(n) OVER (PARTITION BY username) AS BIGINT) AS total_count
  FROM (SELECT username, userid, count(*) AS n FROM units GROUP BY username, userid)
)"""


def _report(variant: str) -> str:
    ctes = [CURRENT_POSTS, LISTED]
    if variant == "dated":
        ctes.append(FIRST_POSTS)
    ctes += [ROSTER, _units(variant), _ACTIVITY]
    return _with(*ctes) + """
SELECT DISTINCT r.fullname, r.username, a.userid, r.email, a.total_count
FROM roster r LEFT JOIN activity a ON r.username = a.username
WHERE r.fullname IS NOT NULL
"""


REPORT_DATED = _report("dated")
REPORT_SINGLE = _report("single")
REPORT_ALL = _report("all")

REPORT_UNLISTED = _with(CURRENT_POSTS, LISTED, ROSTER, _units("single"), _ACTIVITY) + """
SELECT username, userid, total_count FROM activity a
WHERE username IS NULL OR username NOT IN (SELECT username FROM roster)
"""

PARTICIPATION_REPORT_RUN = (
    _with(CURRENT_POSTS, LISTED, FIRST_POSTS, ROSTER)
    + f""",
u_dated AS (SELECT topic, username, userid FROM fp WHERE {ON_TIME}),
u_single AS (SELECT DISTINCT topic, username, userid FROM listed),
u_all AS (SELECT DISTINCT topic, username, userid, title, body, created_at FROM listed),
a_dated AS (SELECT DISTINCT username, userid, CAST(sum(n) OVER (PARTITION BY username) AS BIGINT) AS total_count
            FROM (SELECT username, userid, count(*) AS n FROM u_dated GROUP BY username, userid)),
a_single AS (SELECT DISTINCT username, userid, CAST(sum(n) OVER (PARTITION BY username) AS BIGINT) AS total_count
            FROM (SELECT username, userid, count(*) AS n FROM u_single GROUP BY username, userid)),
a_all AS (SELECT DISTINCT username, userid, CAST(sum(n) OVER (PARTITION BY username) AS BIGINT) AS total_count
            FROM (SELECT username, userid, count(*) AS n FROM u_all GROUP BY username, userid))
SELECT DISTINCT 'dated' AS report, r.fullname, r.username, a.userid, r.email, a.total_count
FROM roster r LEFT JOIN a_dated a ON r.username = a.username WHERE r.fullname IS NOT NULL
UNION ALL
SELECT DISTINCT 'single', r.fullname, r.username, a.userid, r.email, a.total_count
FROM roster r LEFT JOIN a_single a ON r.username = a.username WHERE r.fullname IS NOT NULL
UNION ALL
SELECT DISTINCT 'all', r.fullname, r.username, a.userid, r.email, a.total_count
FROM roster r LEFT JOIN a_all a ON r.username = a.username WHERE r.fullname IS NOT NULL
UNION ALL
SELECT 'unlisted', NULL, username, userid, NULL, total_count FROM a_single
WHERE username IS NULL OR username NOT IN (SELECT username FROM roster)
"""
)

PARTICIPATION = _with(CURRENT_POSTS, LISTED, FIRST_POSTS) + """
SELECT DISTINCT username, userid, title, body, created_at, date,
       CAST(count(*) OVER (PARTITION BY username) AS BIGINT) AS total_count
FROM fp
"""

TOPIC_POSTS = _with(CURRENT_POSTS, LISTED, FIRST_POSTS) + f"""
SELECT topic, username, userid, post_id, title, body, created_at, date, cutoff
FROM fp WHERE {ON_TIME}
"""

DAILY_CONTRIBUTIONS = _with(CURRENT_POSTS, LISTED, FIRST_POSTS) + f"""
SELECT date, CAST(count(*) AS BIGINT) AS daily_count FROM (
  SELECT DISTINCT username, userid, title, body, created_at, date FROM fp WHERE {ON_TIME})
WHERE date IS NOT NULL GROUP BY date
"""

REPORT_VARIANTS_COMPARE = (
    _with(CURRENT_POSTS, LISTED, FIRST_POSTS, ROSTER)
    + f""",
d AS (SELECT username, count(*) AS n FROM fp WHERE {ON_TIME} GROUP BY username),
s AS (SELECT username, count(*) AS n FROM (SELECT DISTINCT topic, username, userid FROM listed) GROUP BY username),
a AS (SELECT username, count(*) AS n FROM (SELECT DISTINCT topic, username, userid, title, body, created_at FROM listed) GROUP BY username)
SELECT r.fullname, r.username, r.email,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dated,
       CAST(coalesce(s.n, 0) AS BIGINT) AS single,
       CAST(coalesce(a.n, 0) AS BIGINT) AS "all"
FROM (SELECT DISTINCT fullname, username, email FROM roster WHERE fullname IS NOT NULL) r
LEFT JOIN d ON r.username = d.username
LEFT JOIN s ON r.username = s.username
LEFT JOIN a ON r.username = a.username
"""
)

JOIN_FULL_ROSTER = _with(CURRENT_POSTS, LISTED, ROSTER, _units("single"), _ACTIVITY) + """
SELECT coalesce(a.username, r.username) AS username, a.userid, a.total_count, r.fullname, r.email
FROM activity a FULL OUTER JOIN roster r ON a.username = r.username
"""

JOIN_ANTI_ROSTER = _with(CURRENT_POSTS, LISTED, ROSTER) + """
SELECT post_id, topic, username, userid FROM listed
WHERE username IS NULL OR username NOT IN (SELECT username FROM roster)
"""

SORT_REPORT = (
    "SELECT CAST(row_number() OVER (ORDER BY total_count DESC NULLS LAST, fullname ASC NULLS LAST, "
    "username ASC NULLS LAST, userid ASC NULLS LAST, email ASC NULLS LAST) - 1 AS BIGINT) AS pos, "
    "fullname, username, userid, email, total_count FROM ("
    + REPORT_SINGLE
    + ")"
)

SINK_REPORT_CSV = SORT_REPORT

FLATTEN_POSTS = """
SELECT topic, "user".login AS username, "user".id AS userid, title, body, created_at FROM discussion_posts
"""

DISTINCT_POSTS = "SELECT DISTINCT * FROM (" + FLATTEN_POSTS + ")"

UNION_TOPICS = """
SELECT topic, post_id, "user".login AS username, "user".id AS userid, title, body, created_at
FROM discussion_posts WHERE topic IN (SELECT topic FROM workshop_topics)
"""

FIRST_POST_PER_USER = _with(CURRENT_POSTS) + """
SELECT topic, username, userid, post_id, title, body, created_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY topic, username, userid
    ORDER BY post_ts ASC NULLS LAST, title ASC, body ASC NULLS LAST, post_id ASC) AS rn2
  FROM cur)
WHERE rn2 = 1
"""

COUNT_OVER_USER = _with(CURRENT_POSTS) + """
SELECT post_id, topic, username, CAST(count(*) OVER (PARTITION BY username) AS BIGINT) AS total_count FROM cur
"""

COUNT_OVER_DATE = _with(CURRENT_POSTS) + """
SELECT post_id, date, CAST(count(*) OVER (PARTITION BY date) AS BIGINT) AS daily_count FROM cur
"""

SORT_CHRONOLOGICAL = _with(CURRENT_POSTS) + """
SELECT topic, CAST(row_number() OVER (
    PARTITION BY topic ORDER BY post_ts ASC NULLS LAST, title ASC, body ASC NULLS LAST, post_id ASC) - 1 AS BIGINT) AS pos,
  post_id, created_at
FROM cur
"""

JOIN_TOPIC_CUTOFFS = _with(CURRENT_POSTS, LISTED) + """
SELECT post_id, topic, date, cutoff FROM listed
"""

FILTER_CUTOFF = _with(CURRENT_POSTS, LISTED) + f"""
SELECT post_id, topic, date, cutoff FROM listed WHERE {ON_TIME}
"""

POST_DATE = f"""
SELECT post_id, created_at,
  CASE WHEN regexp_full_match(left(created_at, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left(created_at, 4) <> '0000'
       THEN CAST(try_strptime(left(created_at, 10), '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(created_at, '{_TS_SHAPE}') AND left(created_at, 4) <> '0000'
       THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_ts
FROM discussion_posts
"""

FILL_TEMPLATE = """
SELECT topic,
  CASE WHEN strpos(t, 'NAME') > 0
       THEN left(t, strpos(t, 'NAME') - 1) || topic || substr(t, strpos(t, 'NAME') + 4)
       ELSE t END AS url
FROM (SELECT topic, 'https://forum.example.org/repos/NAME/issues?per_page=1000' AS t FROM workshop_topics)
"""

_DATED_FIRST = """
dfp AS (
  SELECT * FROM (
    SELECT c.*, t.cutoff, row_number() OVER (
      PARTITION BY c.topic, username, userid
      ORDER BY post_ts ASC NULLS LAST, title ASC, body ASC NULLS LAST, post_id ASC) AS rn2
    FROM cur c JOIN workshop_topics t ON c.topic = t.topic WHERE t.cutoff IS NOT NULL)
  WHERE rn2 = 1
)"""

LATE_POST_AUDIT = _with(CURRENT_POSTS, _DATED_FIRST) + """
SELECT t.topic, t.cutoff,
  CAST(count(*) FILTER (WHERE f.date <= f.cutoff) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE f.date > f.cutoff) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE f.post_id IS NOT NULL AND f.date IS NULL) AS BIGINT) AS undated,
  CAST(count(DISTINCT f.username) AS BIGINT) AS users
FROM workshop_topics t LEFT JOIN dfp f ON t.topic = f.topic
WHERE t.cutoff IS NOT NULL
GROUP BY t.topic, t.cutoff
"""

STREAM_LATE_ARRIVALS = _with(CURRENT_POSTS, _DATED_FIRST) + """
SELECT t.topic, t.cutoff,
  CAST(count(f.post_id) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE f.fetched_at >= CAST(t.cutoff + 1 AS TIMESTAMP)) AS BIGINT) AS landed_late,
  CAST(max(CASE WHEN f.fetched_at >= CAST(t.cutoff + 1 AS TIMESTAMP)
                THEN floor((epoch(f.fetched_at) - epoch(CAST(t.cutoff + 1 AS TIMESTAMP))) / 86400) END) AS BIGINT)
    AS max_delay_days
FROM workshop_topics t LEFT JOIN (SELECT * FROM dfp WHERE date <= cutoff) f ON t.topic = f.topic
WHERE t.cutoff IS NOT NULL
GROUP BY t.topic, t.cutoff
"""

_NAMED_HANDLES = "handles AS (SELECT DISTINCT username FROM roster WHERE fullname IS NOT NULL)"

ROSTER_COVERAGE_PER_TOPIC = _with(CURRENT_POSTS, LISTED, FIRST_POSTS, ROSTER, _NAMED_HANDLES) + f""",
posted AS (
  SELECT topic, count(DISTINCT username) AS n FROM fp
  WHERE {ON_TIME} AND username IN (SELECT username FROM handles) GROUP BY topic)
SELECT t.topic, t.cutoff, CAST(coalesce(p.n, 0) AS BIGINT) AS posted,
  CAST((SELECT count(*) FROM handles) AS BIGINT) AS roster_size,
  CASE WHEN (SELECT count(*) FROM handles) = 0 THEN NULL
       ELSE coalesce(p.n, 0) / (SELECT count(*) FROM handles) END AS share
FROM workshop_topics t LEFT JOIN posted p ON t.topic = p.topic
"""

MISSING_POSTS_PER_MEMBER = _with(CURRENT_POSTS, LISTED, FIRST_POSTS, ROSTER, _NAMED_HANDLES) + f"""
SELECT h.username, t.topic, t.cutoff
FROM handles h, workshop_topics t
WHERE t.cutoff IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fp WHERE fp.username = h.username AND fp.topic = t.topic AND {ON_TIME})
"""


def _norm(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"lower(regexp_replace(regexp_replace({t}, '^@', ''), '(?s)^.*/', ''))"


UNLISTED_LOGIN_CANDIDATES = _with(CURRENT_POSTS, LISTED, ROSTER) + f""",
logins AS (
  SELECT DISTINCT username AS login FROM listed
  WHERE username IS NOT NULL AND username NOT IN (SELECT username FROM roster)),
rows AS (SELECT DISTINCT username, fullname, email FROM roster)
SELECT l.login, r.username AS roster_username, r.fullname, r.email
FROM logins l JOIN rows r ON {_norm('l.login')} = {_norm('r.username')}
WHERE l.login <> r.username
"""

RENAMED_LOGINS = _with(CURRENT_POSTS) + """
SELECT userid, username, CAST(count(*) AS BIGINT) AS n_posts, min(post_ts) AS first_seen, max(post_ts) AS last_seen
FROM cur
WHERE userid IS NOT NULL AND username IS NOT NULL
  AND userid IN (
    SELECT userid FROM cur WHERE userid IS NOT NULL AND username IS NOT NULL
    GROUP BY userid HAVING count(DISTINCT username) >= 2)
GROUP BY userid, username
"""

TOP_POSTERS = _with(CURRENT_POSTS, LISTED) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, username ASC) AS BIGINT) AS rank, username, n_posts
  FROM (SELECT username, CAST(count(*) AS BIGINT) AS n_posts FROM listed WHERE username IS NOT NULL GROUP BY username))
WHERE rank <= 10
"""

INGEST_ROSTER = _with(ROSTER) + """
SELECT DISTINCT username, fullname, email FROM roster
"""

FILTER_NOT_NULL = f"""
SELECT * FROM (
  SELECT {_clean('username')} AS username, {_clean('fullname')} AS fullname, email, submitted_at
  FROM roster_responses)
WHERE username IS NOT NULL AND fullname IS NOT NULL
"""

ROSTER_UPSERT = _with(ROSTER) + """
SELECT username, fullname, email, submitted_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY username
    ORDER BY submitted_at DESC NULLS LAST, fullname DESC NULLS LAST, email DESC NULLS LAST) AS rn
  FROM roster)
WHERE rn = 1
"""

_LOAD = """
load AS (
  SELECT coalesce(m.course, s.course) AS course,
         CAST(coalesce(m.n, 0) AS BIGINT) AS n, CAST(coalesce(s.k, 0) AS BIGINT) AS k
  FROM (SELECT course, count(*) AS n FROM course_members GROUP BY course) m
  FULL OUTER JOIN (SELECT course, count(*) AS k FROM course_slots GROUP BY course) s ON m.course = s.course
)"""

SLOT_LOAD = _with(_LOAD) + """
SELECT course, n AS n_members, k AS n_slots,
  CASE WHEN k > 0 THEN n // k END AS ratio,
  CASE WHEN k > 0 THEN n % k END AS remainder
FROM load
"""

CHECK_OVERLOAD = _with(_LOAD) + """
SELECT course, CASE WHEN k > 0 THEN n // k END AS ratio, CASE WHEN k > 0 THEN n // k > 6 END AS overloaded FROM load
"""

CHECK_UNDERUSE = _with(_LOAD) + """
SELECT course, CASE WHEN k > 0 THEN n // k END AS ratio, CASE WHEN k > 0 THEN n // k < 3 END AS underused FROM load
"""

_RECORDED = """
rec AS (
  SELECT m.course, m.member_id, m.name, s.k,
         row_number() OVER (PARTITION BY m.course ORDER BY m.member_id) - 1 AS p
  FROM course_members m JOIN (SELECT course, count(*) AS k FROM course_slots GROUP BY course) s
    ON m.course = s.course
)"""

ROUND_ROBIN = _with(_RECORDED) + """
SELECT course, member_id, CAST(p % k AS BIGINT) AS grp, CAST(p // k AS BIGINT) AS seat FROM rec
"""

JOIN_SLOTS_REVERSED = _with(_RECORDED) + """
SELECT r.course, r.member_id, CAST(r.k - 1 - r.p % r.k AS INTEGER) AS slot_idx,
  CAST(try_strptime(s.slot_date, '%m-%d-%Y') AS DATE) AS slot_date
FROM rec r LEFT JOIN (SELECT DISTINCT course, slot_idx, slot_date FROM course_slots) s
  ON r.course = s.course AND s.slot_idx = r.k - 1 - r.p % r.k
"""


def _schedule(order: str) -> str:
    return _with(_LOAD) + f""",
pos AS (
  SELECT m.course, m.member_id, m.name, l.k,
         row_number() OVER (PARTITION BY m.course ORDER BY {order}) - 1 AS p
  FROM course_members m JOIN load l ON m.course = l.course
  WHERE l.k > 0 AND l.n // l.k <= 6)
SELECT p.course, CAST(p.k - 1 - p.p % p.k AS INTEGER) AS slot_idx,
  CAST(try_strptime(s.slot_date, '%m-%d-%Y') AS DATE) AS slot_date,
  CAST(p.p // p.k AS BIGINT) AS seat, p.member_id, p.name
FROM pos p LEFT JOIN (SELECT DISTINCT course, slot_idx, slot_date FROM course_slots) s
  ON p.course = s.course AND s.slot_idx = p.k - 1 - p.p % p.k
"""


REPLAY_SCHEDULE = _schedule("m.member_id")
ASSIGN_SLOTS = _schedule("md5('7:' || CAST(m.member_id AS VARCHAR)), m.member_id")

SCHEDULE_LINE = (
    "SELECT member_id, strftime(slot_date, '%m-%d-%Y') || ' : ' || coalesce(name, 'None') AS line FROM ("
    + REPLAY_SCHEDULE
    + ")"
)

SINK_SCHEDULE_TEXT = (
    "SELECT course, CAST(row_number() OVER (PARTITION BY course ORDER BY slot_idx, seat) - 1 AS BIGINT) AS line_no, "
    "strftime(slot_date, '%m-%d-%Y') || ' : ' || coalesce(name, 'None') AS line FROM ("
    + REPLAY_SCHEDULE
    + ")"
)

SEEDED_SHUFFLE = """
SELECT course, member_id,
  CAST(row_number() OVER (PARTITION BY course ORDER BY md5('7:' || CAST(member_id AS VARCHAR)), member_id) - 1 AS BIGINT) AS pos
FROM course_members
"""

INGEST_GRADESHEET = """
SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) - 1 AS BIGINT) AS idx,
  full_name, github_handle AS handle, ta AS grader
FROM gradesheet_rows
"""

_LABELLED = """
lab AS (
  SELECT *, CAST(row_number() OVER (ORDER BY row_key) AS VARCHAR) || '__' || replace(lower(full_name), ' ', '_') AS label
  FROM gradesheet_rows
)"""

FOLDER_LABEL = _with(_LABELLED) + "SELECT row_key, label FROM lab"

ROW_ORDINAL = """
SELECT assignment, name, CAST(row_number() OVER (ORDER BY assignment, name) - 1 AS BIGINT) AS pos FROM folder_listing
"""

_GRADERS = """
ranked AS (
  SELECT ta, row_number() OVER (ORDER BY count(*) DESC, ta ASC) AS r
  FROM gradesheet_rows WHERE ta IS NOT NULL GROUP BY ta
),
g AS (SELECT (SELECT ta FROM ranked WHERE r = 1) AS odd, (SELECT ta FROM ranked WHERE r = 2) AS even)"""

GRADER_ROTATION = _with(_GRADERS) + """
SELECT a.assignment, CASE WHEN ((a.assignment % 2) + 2) % 2 = 1 THEN g.odd ELSE g.even END AS grader
FROM (SELECT DISTINCT assignment FROM folder_listing) a, g
"""

FILTER_GRADER = _with(_GRADERS) + """
SELECT row_key, full_name, github_handle, ta FROM gradesheet_rows WHERE ta = (SELECT odd FROM g)
"""

GRADING_WORKLIST = _with(_GRADERS, _LABELLED) + """
SELECT row_key, label, github_handle AS handle, ta AS grader FROM lab WHERE ta = (SELECT odd FROM g)
"""

_SPLIT = """
tok AS (
  SELECT list_id, assignment, fork, CAST(i - 1 AS BIGINT) AS pos, handle FROM (
    SELECT list_id, assignment, fork, unnest(toks) AS handle, generate_subscripts(toks, 1) AS i
    FROM (SELECT list_id, assignment, fork,
                 list_filter(regexp_split_to_array(handles, '[ \\t\\r\\n]+'), lambda x: x <> '') AS toks
          FROM handle_lists))
),
dirs AS (SELECT DISTINCT assignment, name FROM folder_listing WHERE is_dir)"""

SPLIT_HANDLES = _with(_SPLIT) + "SELECT list_id, assignment, pos, handle FROM tok"

SUBMISSION_URL = _with(_SPLIT) + """
SELECT DISTINCT assignment, handle, fork, 'https://git.example.edu/' || handle || '/' || fork AS url FROM tok
"""

COLLECTION_RUN = _with(_SPLIT) + """
SELECT h.assignment, h.handle, 'https://git.example.edu/' || h.handle || '/' || h.fork AS url,
  CASE WHEN d.name IS NOT NULL THEN 'collected' ELSE 'pending' END AS status
FROM (SELECT assignment, handle, max(fork) AS fork FROM tok GROUP BY assignment, handle) h
LEFT JOIN dirs d ON h.assignment = d.assignment AND h.handle = d.name
"""

COLLECTION_MANIFEST = "SELECT handle, url, status FROM (" + COLLECTION_RUN + ") WHERE assignment = 8"

PENDING_SUBMISSIONS = _with(_SPLIT) + """
SELECT DISTINCT assignment, handle FROM tok t
WHERE NOT EXISTS (SELECT 1 FROM dirs d WHERE d.assignment = t.assignment AND d.name = t.handle)
"""

COLLECTION_PROGRESS = _with(_SPLIT) + """
SELECT h.assignment, CAST(count(*) AS BIGINT) AS listed,
  CAST(count(d.name) AS BIGINT) AS collected,
  CAST(count(*) - count(d.name) AS BIGINT) AS pending,
  count(d.name) / count(*) AS share
FROM (SELECT DISTINCT assignment, handle FROM tok) h
LEFT JOIN dirs d ON h.assignment = d.assignment AND h.handle = d.name
GROUP BY h.assignment
"""

INGEST_POSTS = f"""
SELECT post_id, topic, "user".login AS username, "user".id AS userid, title, body,
       c_ts AS created_at, u_ts AS updated_at, CAST(c_ts AS DATE) AS date, fetched_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY post_id ORDER BY u_ts DESC, fetched_at DESC, topic DESC NULLS LAST,
      "user".login DESC NULLS LAST, "user".id DESC NULLS LAST, title DESC NULLS LAST,
      body DESC NULLS LAST, c_ts DESC) AS rn
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(created_at, '{_TS_SHAPE}') AND left(created_at, 4) <> '0000'
           THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS c_ts,
      CASE WHEN regexp_full_match(updated_at, '{_TS_SHAPE}') AND left(updated_at, 4) <> '0000'
           THEN try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') END AS u_ts
    FROM discussion_posts)
  WHERE c_ts IS NOT NULL AND u_ts IS NOT NULL)
WHERE rn = 1
"""

PROJECT_COLUMNS = "SELECT username, fullname, total_count FROM (" + REPORT_SINGLE + ")"

DISTINCT_ROWS = DISTINCT_POSTS

DERIVE_COLUMNS = _with(_GRADERS) + """
SELECT row_key, CAST(row_number() OVER (ORDER BY row_key) - 1 AS BIGINT) AS idx,
  CAST(row_number() OVER (ORDER BY row_key) AS VARCHAR) || '__' || replace(lower(full_name), ' ', '_') AS label,
  github_handle AS handle, (SELECT odd FROM g) AS odd_grader
FROM gradesheet_rows
"""

HANDLE_RECONCILIATION = _with(_SPLIT) + f""",
sheet AS (SELECT row_key, github_handle AS sheet_handle FROM gradesheet_rows WHERE github_handle IS NOT NULL),
ranked AS (
  SELECT h.assignment, h.handle, s.sheet_handle, s.row_key,
         row_number() OVER (PARTITION BY h.assignment, h.handle ORDER BY s.sheet_handle, s.row_key) AS rn,
         count(*) OVER (PARTITION BY h.assignment, h.handle) AS candidates
  FROM (SELECT DISTINCT assignment, handle FROM tok) h
  JOIN sheet s ON {_norm('h.handle')} = {_norm('s.sheet_handle')}
  WHERE h.handle NOT IN (SELECT sheet_handle FROM sheet))
SELECT assignment, handle, sheet_handle, row_key, CAST(candidates AS BIGINT) AS candidates FROM ranked WHERE rn = 1
"""

GRADER_BALANCE = _with(_GRADERS) + """,
rot AS (
  SELECT CASE WHEN ((a.assignment % 2) + 2) % 2 = 1 THEN g.odd ELSE g.even END AS grader
  FROM (SELECT DISTINCT assignment FROM folder_listing) a, g)
SELECT r.ta AS grader, CAST(count(*) AS BIGINT) AS rows,
  count(*) / (SELECT count(*) FROM gradesheet_rows) AS share,
  CAST(coalesce((SELECT count(*) FROM rot WHERE rot.grader = r.ta), 0) AS BIGINT) AS assignments,
  CAST(count(*) * coalesce((SELECT count(*) FROM rot WHERE rot.grader = r.ta), 0) AS BIGINT) AS total_work
FROM gradesheet_rows r WHERE r.ta IS NOT NULL GROUP BY r.ta
"""

POSTS_PER_WEEK = _with(CURRENT_POSTS, LISTED) + """,
wk AS (SELECT topic, username, cutoff, CAST(date_trunc('week', date) AS DATE) AS week_start
       FROM listed WHERE date IS NOT NULL),
p AS (SELECT topic, week_start, CAST(count(*) AS BIGINT) AS posts, max(cutoff) AS cutoff
      FROM wk GROUP BY topic, week_start),
n AS (SELECT topic, week_start, CAST(count(*) AS BIGINT) AS new_posters FROM (
        SELECT topic, username, min(week_start) AS week_start FROM wk
        WHERE username IS NOT NULL GROUP BY topic, username)
      GROUP BY topic, week_start)
SELECT p.topic, p.week_start, p.posts, CAST(coalesce(n.new_posters, 0) AS BIGINT) AS new_posters,
       p.cutoff, coalesce(p.week_start > p.cutoff, false) AS after_cutoff
FROM p LEFT JOIN n ON p.topic = n.topic AND p.week_start = n.week_start
"""

# Every topic's credits, from the posts landed when its report was printed and from all.
REPORT_CORRECTIONS = f"""
WITH moments AS (
  SELECT topic AS on_topic, cutoff, 'lost' AS kind, CAST(cutoff + 1 AS TIMESTAMP) AS moment FROM workshop_topics WHERE cutoff IS NOT NULL
  UNION ALL
  SELECT topic, cutoff, 'gained', TIMESTAMP '9999-01-01' FROM workshop_topics WHERE cutoff IS NOT NULL
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY kind, on_topic, post_id {_BEST_VERSION}) AS version
  FROM moments JOIN discussion_posts ON fetched_at < moment
), timed AS (
  SELECT *, "user".login AS username, "user".id AS userid, {_POST_TIME_AND_DATE}
  FROM versions WHERE version = 1 AND topic = on_topic
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY kind, topic, username, userid ORDER BY post_ts NULLS LAST, title, body NULLS LAST, post_id) AS place
  FROM timed
), credits AS (
  SELECT DISTINCT kind, topic, username, cutoff FROM firsts WHERE place = 1 AND username IS NOT NULL AND date <= cutoff
)
SELECT topic, username, cutoff, min(kind) AS change FROM credits GROUP BY ALL HAVING count(*) = 1
"""

_LEDGER = """
sheet AS (
  SELECT *, replace(lower(full_name), ' ', '_') AS clean,
         CAST(row_number() OVER (ORDER BY row_key) AS VARCHAR) || '__' || replace(lower(full_name), ' ', '_') AS label
  FROM gradesheet_rows
), dirs AS (
  SELECT DISTINCT assignment, name FROM folder_listing WHERE is_dir
), outdated AS (
  SELECT * FROM dirs WHERE regexp_matches(name, '^[0-9]+__') AND name NOT IN (SELECT label FROM sheet WHERE label IS NOT NULL)
), ledger AS (
  SELECT s.row_key, a.assignment, coalesce(min(h.name), min(l.name), min(o.name)) AS folder,
         CASE WHEN min(h.name) IS NOT NULL THEN 'collected' WHEN min(l.name) IS NOT NULL THEN 'labelled'
              WHEN min(o.name) IS NOT NULL THEN 'unsure' ELSE 'missing' END AS status
  FROM sheet s CROSS JOIN (SELECT DISTINCT assignment FROM folder_listing) a
  LEFT JOIN dirs h ON h.assignment = a.assignment AND h.name = s.github_handle
  LEFT JOIN dirs l ON l.assignment = a.assignment AND l.name = s.label
  LEFT JOIN outdated o ON o.assignment = a.assignment AND regexp_replace(o.name, '^[0-9]+__', '') = s.clean
  GROUP BY s.row_key, a.assignment
)"""

SUBMISSION_LEDGER = _with(_LEDGER) + "SELECT row_key, assignment, status, folder FROM ledger"

TERM_RECORD = _with(CURRENT_POSTS, LISTED, FIRST_POSTS, _LEDGER) + f""",
ids AS (SELECT DISTINCT username, userid FROM cur WHERE username IS NOT NULL AND userid IS NOT NULL),
logins AS (
  SELECT row_key, github_handle AS login FROM gradesheet_rows
  UNION
  SELECT row_key, other.username FROM gradesheet_rows JOIN ids own ON own.username = github_handle JOIN ids other ON other.userid = own.userid
), topics AS (
  SELECT row_key, count(DISTINCT topic) AS n FROM logins JOIN fp ON username = login WHERE {ON_TIME} GROUP BY row_key
), work AS (
  SELECT row_key, count(*) FILTER (status IN ('collected', 'labelled')) AS handed_in, count(*) FILTER (status = 'unsure') AS unsure
  FROM ledger GROUP BY row_key
)
SELECT g.row_key, full_name, github_handle, CASE WHEN github_handle IS NOT NULL THEN coalesce(n, 0) END AS topics_in_time,
       coalesce(handed_in, 0) AS handed_in, coalesce(unsure, 0) AS unsure
FROM gradesheet_rows g LEFT JOIN topics t ON t.row_key = g.row_key LEFT JOIN work w ON w.row_key = g.row_key
"""


_VERSION_ORDER = """
      ORDER BY updated_at DESC, fetched_at DESC, topic DESC NULLS LAST, username DESC NULLS LAST, userid DESC NULLS LAST,
               created_at DESC NULLS LAST, title DESC NULLS LAST, sha256(body) DESC NULLS LAST"""

POST_HISTORY = f"""
WITH landed AS (
  SELECT DISTINCT post_id, updated_at, fetched_at, topic, "user".login AS username, "user".id AS userid, created_at, title, body FROM discussion_posts
), moments AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id, fetched_at {_VERSION_ORDER}) AS rn FROM landed) WHERE rn = 1
), current AS (
  SELECT * FROM moments m
  WHERE NOT EXISTS (SELECT 1 FROM moments b WHERE b.post_id = m.post_id AND b.fetched_at < m.fetched_at AND b.updated_at > m.updated_at)
), changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, lag(row(topic, username, userid, title, body, created_at, updated_at)) OVER w AS before
    FROM current WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at))
  WHERE n = 1 OR before IS DISTINCT FROM row(topic, username, userid, title, body, created_at, updated_at)
)
SELECT post_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY post_id ORDER BY fetched_at) AS valid_to,
       topic, username, userid, title, body, created_at, updated_at
FROM changes
"""

LATE_REWRITES = _with(CURRENT_POSTS, LISTED, FIRST_POSTS) + f""",
versions AS (
  SELECT post_id, title, body, updated_at, fetched_at, try_cast(left(updated_at, 10) AS DATE) AS updated_on FROM discussion_posts
), then_ AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY fp.post_id ORDER BY v.updated_at DESC, v.fetched_at DESC, v.title DESC, v.body DESC NULLS LAST) AS rn
    FROM fp JOIN versions v ON v.post_id = fp.post_id AND v.updated_on <= fp.cutoff)
  WHERE rn = 1
)
SELECT topic, username, userid, fp.post_id, cutoff, CASE WHEN t.post_id IS NULL THEN 'unseen' ELSE 'rewritten' END AS change,
       t.body AS body_then, fp.body AS body_now
FROM fp LEFT JOIN then_ t ON t.post_id = fp.post_id
WHERE cutoff IS NOT NULL AND {ON_TIME} AND NOT coalesce(try_cast(left(fp.updated_at, 10) AS DATE) <= cutoff, false)
  AND (t.post_id IS NULL OR t.title IS DISTINCT FROM fp.title OR t.body IS DISTINCT FROM fp.body)
"""


def loose(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {trimmed} <> 'NA' THEN nullif(lower(regexp_replace(regexp_replace({trimmed}, '^@', ''), '^.*/', '', 's')), '') END"


def _name_key(col: str) -> str:
    turned = f"CASE WHEN contains({col}, ',') THEN substr({col}, strpos({col}, ',') + 1) || ' ' || left({col}, strpos({col}, ',') - 1) ELSE {col} END"
    words = f"list_filter(regexp_split_to_array({turned}, '{_WS}+'), lambda x: x <> '')"
    return f"CASE WHEN len({words}) > 0 THEN lower({words}[1] || ' ' || {words}[-1]) END"


GRADESHEET_HANDLES = f"""
WITH live AS (
  SELECT "user".login AS login FROM discussion_posts WHERE "user".login IS NOT NULL UNION SELECT name FROM folder_listing WHERE is_dir
), spare AS (
  SELECT login, {loose('login')} AS loose FROM live WHERE login NOT IN (SELECT github_handle FROM gradesheet_rows WHERE github_handle IS NOT NULL)
), pairs AS (
  SELECT row_key, login FROM gradesheet_rows JOIN spare ON loose = {loose('github_handle')}
  UNION
  SELECT row_key, login FROM gradesheet_rows
  JOIN roster_responses ON {_name_key('fullname')} = {_name_key('full_name')} JOIN spare ON loose = {loose('username')}
), found AS (
  SELECT row_key, count(*) AS n, min(login) AS login FROM pairs GROUP BY row_key
), judged AS (
  SELECT g.*, f.login,
         CASE WHEN github_handle IN (SELECT login FROM live) THEN 'kept'
              WHEN n = 1 AND (SELECT count(*) FROM pairs p WHERE p.login = f.login) = 1 THEN 'repaired'
              WHEN n >= 1 THEN 'unsure' ELSE 'open' END AS status
  FROM gradesheet_rows g LEFT JOIN found f ON f.row_key = g.row_key
)
SELECT row_key, full_name, github_handle, CASE WHEN status = 'repaired' THEN login ELSE github_handle END AS new_handle, status FROM judged
"""

QUERIES: dict[str, str] = {
    "posts_per_week": POSTS_PER_WEEK,
    "handle_reconciliation": HANDLE_RECONCILIATION,
    "grader_balance": GRADER_BALANCE,
    "project_columns": PROJECT_COLUMNS,
    "distinct_rows": DISTINCT_ROWS,
    "derive_columns": DERIVE_COLUMNS,
    "ingest_posts": INGEST_POSTS,
    "report_dated": REPORT_DATED,
    "report_corrections": REPORT_CORRECTIONS,
    "submission_ledger": SUBMISSION_LEDGER,
    "term_record": TERM_RECORD,
    "report_single": REPORT_SINGLE,
    "report_all": REPORT_ALL,
    "report_unlisted": REPORT_UNLISTED,
    "participation_report_run": PARTICIPATION_REPORT_RUN,
    "participation": PARTICIPATION,
    "topic_posts": TOPIC_POSTS,
    "daily_contributions": DAILY_CONTRIBUTIONS,
    "report_variants_compare": REPORT_VARIANTS_COMPARE,
    "join_full_roster": JOIN_FULL_ROSTER,
    "join_anti_roster": JOIN_ANTI_ROSTER,
    "sort_report": SORT_REPORT,
    "sink_report_csv": SINK_REPORT_CSV,
    "flatten_posts": FLATTEN_POSTS,
    "distinct_posts": DISTINCT_POSTS,
    "union_topics": UNION_TOPICS,
    "first_post_per_user": FIRST_POST_PER_USER,
    "count_over_user": COUNT_OVER_USER,
    "count_over_date": COUNT_OVER_DATE,
    "sort_chronological": SORT_CHRONOLOGICAL,
    "join_topic_cutoffs": JOIN_TOPIC_CUTOFFS,
    "filter_cutoff": FILTER_CUTOFF,
    "post_date": POST_DATE,
    "fill_template": FILL_TEMPLATE,
    "late_post_audit": LATE_POST_AUDIT,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS,
    "roster_coverage_per_topic": ROSTER_COVERAGE_PER_TOPIC,
    "missing_posts_per_member": MISSING_POSTS_PER_MEMBER,
    "unlisted_login_candidates": UNLISTED_LOGIN_CANDIDATES,
    "renamed_logins": RENAMED_LOGINS,
    "top_posters": TOP_POSTERS,
    "ingest_roster": INGEST_ROSTER,
    "filter_not_null": FILTER_NOT_NULL,
    "roster_upsert": ROSTER_UPSERT,
    "slot_load": SLOT_LOAD,
    "check_overload": CHECK_OVERLOAD,
    "check_underuse": CHECK_UNDERUSE,
    "round_robin": ROUND_ROBIN,
    "join_slots_reversed": JOIN_SLOTS_REVERSED,
    "replay_schedule": REPLAY_SCHEDULE,
    "assign_slots": ASSIGN_SLOTS,
    "schedule_line": SCHEDULE_LINE,
    "sink_schedule_text": SINK_SCHEDULE_TEXT,
    "seeded_shuffle": SEEDED_SHUFFLE,
    "ingest_gradesheet": INGEST_GRADESHEET,
    "folder_label": FOLDER_LABEL,
    "row_ordinal": ROW_ORDINAL,
    "grader_rotation": GRADER_ROTATION,
    "filter_grader": FILTER_GRADER,
    "grading_worklist": GRADING_WORKLIST,
    "split_handles": SPLIT_HANDLES,
    "submission_url": SUBMISSION_URL,
    "collection_run": COLLECTION_RUN,
    "collection_manifest": COLLECTION_MANIFEST,
    "pending_submissions": PENDING_SUBMISSIONS,
    "collection_progress": COLLECTION_PROGRESS,
    "post_history": POST_HISTORY,
    "late_rewrites": LATE_REWRITES,
    "gradesheet_handles": GRADESHEET_HANDLES,
}
