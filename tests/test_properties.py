"""Column expressions against plain-Python definitions on generated strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.functions import clean_field, folder_label, loose_login, post_date, post_time, split_tokens

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
WS = " \t\n\r\f\x0b"
texts = st.lists(st.text(alphabet=st.sampled_from(list("aB@/ _.-NA9é世") + list(WS)), max_size=12), min_size=1, max_size=30)


def _col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


@SETTINGS
@given(values=texts)
def test_split_tokens_matches_python(spark, values):
    got = [r[0] for r in _col(spark, values).select(split_tokens("c")).collect()]
    assert got == [[t for t in re.split(r"[ \t\r\n]+", v) if t] for v in values]


@SETTINGS
@given(values=texts)
def test_clean_field_matches_python(spark, values):
    def clean(v):
        t = v.strip(WS)
        return None if t in ("", "NA") else t

    got = [r[0] for r in _col(spark, values).select(clean_field("c")).collect()]
    assert got == [clean(v) for v in values]


@SETTINGS
@given(values=texts)
def test_loose_login_matches_python(spark, values):
    def norm(v):
        t = v.strip(WS)
        t = t[1:] if t.startswith("@") else t
        return t.rsplit("/", 1)[-1].lower()

    got = [r[0] for r in _col(spark, values).select(loose_login("c")).collect()]
    assert got == [norm(v) for v in values]


@SETTINGS
@given(values=texts)
def test_folder_label_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, c string")
    got = [r[0] for r in df.orderBy("i").select(folder_label("i", "c")).collect()]
    assert got == [f"{i + 1}__" + v.lower().replace(" ", "_") for i, v in enumerate(values)]


stamps = st.tuples(
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60), st.integers(0, 60)
)


@SETTINGS
@given(parts=st.lists(stamps, min_size=1, max_size=30))
def test_post_time_and_date_match_python(spark, parts):
    values = [f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z" for y, mo, d, h, mi, s in parts]

    def parse_time(v):
        try:
            t = dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return None
        return t if t.year >= 1 else None

    def parse_date(v):
        try:
            return dt.datetime.strptime(v[:10], "%Y-%m-%d").date()
        except ValueError:
            return None

    got = [tuple(r) for r in _col(spark, values).select(post_time("c"), post_date("c")).collect()]
    assert got == [(parse_time(v), parse_date(v)) for v in values]


@SETTINGS
@given(
    values=texts,
    template=st.text(alphabet=st.sampled_from(list("NAME/x?=_")), max_size=20),
    token=st.sampled_from(["NAME", "x", "/"]),
)
def test_fill_template_matches_python(spark, values, template, token):
    from cohortkit.functions import fill_template
    from pyspark.sql import functions as F

    df = _col(spark, values)
    got = [r[0] for r in df.select(fill_template(template, token, F.col("c"))).collect()]
    assert got == [template.replace(token, v, 1) for v in values]
    by_column = [r[0] for r in df.select(fill_template(F.lit(template), F.lit(token), F.col("c"))).collect()]
    assert by_column == got


@SETTINGS
@given(sizes=st.lists(st.integers(0, 140), min_size=1, max_size=6), salt=st.integers(0, 10**6))
def test_distinct_estimate_exact_when_small(spark, sizes, salt):
    from cohortkit.operators import approx_distinct

    rows = [(g, f"user{salt}-{i}") for g, n in enumerate(sizes) for i in range(n) for _ in range(2)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "g int, u string")
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct("u").alias("n")).collect()}
    for g, n in enumerate(sizes):
        if n == 0:
            continue
        assert got[g] == n if n < 100 else abs(got[g] - n) <= 0.05 * n


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=60),
    parts=st.integers(1, 7),
)
def test_positions_match_a_sort(spark, rows, parts):
    from pyspark.sql import functions as F

    from cohortkit.operators import positions

    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v int, id int").repartition(parts)
    got = {r["id"]: r["pos"] for r in positions(df, [F.col("v"), F.col("id")], ["g"]).collect()}
    for g in {g for g, _, _ in data}:
        ordered = sorted((v, i) for gg, v, i in data if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))
