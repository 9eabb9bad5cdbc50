"""Text expressions: cleaning typed fields, labels, addresses and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from typed fields: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITE_SPACE = r"[ \t\n\r\f\x0B]"
# Separators between handles in a handle list: runs of space, tab, CR, LF.
HANDLE_SEPARATORS = r"[ \t\r\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces), and nothing else.

    ``\\z`` is the very end of the text; ``$`` would also match before a final line end.
    """
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def clean_field(c: Column | str) -> Column:
    """Survey-field cleaning: trim; empty text or exactly ``NA`` becomes null."""
    t = trim_white(c)
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("string")).otherwise(t)


def fill_template(template: str | Column, token: str | Column, value: Column | str) -> Column:
    """Replace the first occurrence of ``token`` in ``template`` by ``value``.

    Later occurrences stay; a template without the token comes back unchanged.
    With a constant template and token the split is done once, up front.
    """
    value = _col(value)
    if isinstance(template, str) and isinstance(token, str):
        at = template.find(token)
        if at < 0 or token == "":
            return F.lit(template)
        return F.concat(F.lit(template[:at]), value, F.lit(template[at + len(token):]))
    tpl = F.lit(template) if isinstance(template, str) else template
    tok = F.lit(token) if isinstance(token, str) else token
    at = F.position(tok, tpl)
    return F.when(at > 0, F.overlay(tpl, value, at, F.length(tok))).otherwise(tpl)


def submission_url(base: str | Column, handle: Column | str, fork: Column | str) -> Column:
    """``<base>/<handle>/<fork>``; any null part gives a null address."""
    b = F.lit(base) if isinstance(base, str) else base
    return F.concat(b, F.lit("/"), _col(handle), F.lit("/"), _col(fork))


def label_name(name: Column | str) -> Column:
    """A name as labels have it: lower-cased, each space (U+0020) made ``_``."""
    return F.translate(F.lower(_col(name)), " ", "_")


def folder_label(idx: Column | str, name: Column | str) -> Column:
    """``<idx+1>__<name>``: name lower-cased, each space made ``_``.

    Only U+0020 is replaced; other white space, punctuation and accents stay.
    A null name gives a null label.
    """
    number = (_col(idx) + F.lit(1)).cast("bigint").cast("string")
    return F.concat(number, F.lit("__"), label_name(name))


def grader_for(assignment: Column | str, odd: Column | str | None, even: Column | str | None) -> Column:
    """The odd grader for odd assignment numbers (mathematical modulo), else even."""
    a = _col(assignment)
    o = F.lit(odd) if odd is None or isinstance(odd, str) else odd
    e = F.lit(even) if even is None or isinstance(even, str) else even
    return F.when(a.isNull(), F.lit(None).cast("string")).when(
        F.pmod(a, F.lit(2)) == 1, o.cast("string")
    ).otherwise(e.cast("string"))


def schedule_line(date: Column | str, name: Column | str) -> Column:
    """The published schedule line ``MM-dd-yyyy : name``; null names print None."""
    return F.concat(
        F.date_format(_col(date), "MM-dd-yyyy"),
        F.lit(" : "),
        F.coalesce(_col(name), F.lit("None")),
    )


def split_tokens(text: Column | str) -> Column:
    """An array of the non-empty tokens between runs of space, tab, CR, LF."""
    return F.filter(F.split(_col(text), HANDLE_SEPARATORS), lambda t: t != F.lit(""))


def loose_login(c: Column | str) -> Column:
    """Loose login key: trimmed, leading ``@`` and any URL path dropped, lower case."""
    t = trim_white(c)
    t = F.regexp_replace(t, r"^@", "")
    t = F.regexp_replace(t, r"(?s)^.*/", "")
    return F.lower(t)
