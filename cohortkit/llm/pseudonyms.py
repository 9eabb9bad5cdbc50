"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each valid card number, phone number, social security number, IP address and
date is a number below some a * b. A Feistel network maps it to another one:
the value is split into parts below a and b, and in each round one part moves
by a keyed hash of the other. That is a permutation, so different values get
different pseudonyms, equal ones the same in every document, and all stay valid
in their format: cards keep a right check digit, dates stay real days. Social
security and North American phone numbers are counted over the valid ones only,
so that no pseudonym has an area, group or exchange that is never given out.
The local part of an e-mail address has no numeric format; it becomes a keyed
name, and its domain stays.

All of it is built-in column functions. One pattern finds all kinds; the text
between the matches is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, DAYS = "1900-01-01", (172, 361)  # 172 * 361 days: through 2069-12-31

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?<!\w)(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\w)"
PHONE = r"(?:\+1[ .-]?|(?<![\w+]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)|\+(?!1\D)\d{2,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\w)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"
# Only CARD has groups to refer back to, so their numbers hold in the joined pattern too.
# Most characters begin none of the numbers, which the first condition sees at once.
ANY = f"(?=[+(0-9])(?:{'|'.join((IP, DATE, SSN, PHONE, CARD))})|{EMAIL}"


def permuted(value: Column, a: Column, b: Column, secret: Column) -> Column:
    """A keyed permutation of the whole numbers from 0 to a * b - 1."""

    def moved(part: Column, by: Column, below: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", secret, number, by), 256)
        return (part + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % below) % below

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, moved(s["l"], s["r"], a, i)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(moved(s["r"], s["l"], b, i)).alias("r"),
        )

    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * b + s["r"])


def _part(text: Column, start: Column | int, length: Column | int) -> Column:
    return F.substr(text, F.lit(start) if isinstance(start, int) else start, F.lit(length) if isinstance(length, int) else length)


def luhn_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` followed by it pass the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = _part(digits, F.length(digits) - i + 1, 1).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return ((10 - F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10) % 10).cast("string")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""

    def fill(i: Column) -> Column:
        before = F.length(F.regexp_replace(_part(text, 1, i), r"\D", ""))
        return F.when(_part(text, i, 1).rlike(r"\d"), _part(digits, before, 1)).otherwise(_part(text, i, 1))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), fill), "")


# Valid social security numbers: areas 001 to 899 without 666, groups from 01, serials from 0001.
AREAS, GROUPS, SERIALS = 898, 99, 9999


def _ssn_number(digits: Column) -> Column:
    """The place of a social security number among the valid ones."""
    area, group, serial = (_part(digits, at, n).try_cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    return ((area - 1 - (area > 666).cast("long")) * GROUPS + group - 1) * SERIALS + serial - 1


def _ssn_digits(number: Column) -> Column:
    group = F.floor(number / SERIALS)
    area = F.floor(group / GROUPS) + 1
    parts = ((area + (area >= 666).cast("long"), 3), (group % GROUPS + 1, 2), (number % SERIALS + 1, 4))
    return F.concat(*[F.lpad(x.cast("long").cast("string"), n, "0") for x, n in parts])


def _phone_range(digits: Column, at: int) -> tuple[Column, Column]:
    """First code and number of codes of an area or exchange: valid ones start from 200, and others stay below."""
    valid = _part(digits, at, 1) >= "2"
    return F.when(valid, 200).otherwise(0), F.when(valid, 800).otherwise(200)


def _phone_number(digits: Column) -> Column:
    """The place of ten digits among those with the same kinds of area and exchange."""
    (area, _), (exchange, exchanges) = _phone_range(digits, 1), _phone_range(digits, 4)
    codes = (_part(digits, 1, 3).try_cast("long") - area) * exchanges + _part(digits, 4, 3).try_cast("long") - exchange
    return codes * 10_000 + _part(digits, 7, 4).try_cast("long")


def _phone_digits(number: Column, old: Column) -> Column:
    (area, _), (exchange, exchanges) = _phone_range(old, 1), _phone_range(old, 4)
    codes = F.floor(number / 10_000)
    parts = ((F.floor(codes / exchanges) + area, 3), (codes % exchanges + exchange, 3), (number % 10_000, 4))
    return F.concat(*[F.lpad(x.cast("long").cast("string"), n, "0") for x, n in parts])


def _recognised(match: Column) -> Column:
    """The match with its kind, digits and, for a date, its layout."""
    layouts = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
    kinds = {"email": EMAIL, "ip": IP, "date": DATE, "ssn": SSN, "phone": PHONE, "card": CARD}
    return F.struct(
        match.alias("text"),
        F.coalesce(*[F.when(match.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in kinds.items()]).alias("kind"),
        F.regexp_replace(match, r"\D", "").alias("digits"),
        F.when(match.rlike(f"^(?:{DATE})$"), F.coalesce(*[F.when(F.try_to_timestamp(match, F.lit(x)).isNotNull(), F.lit(x)) for x in layouts])).alias("layout"),
    )


def _numbered(m: Column) -> Column:
    """The match with the number that stands for it, its bounds, and the leading digits that stay."""
    kind, digits = m["kind"], m["digits"]
    octets = F.split(m["text"], r"\.")
    ip = F.aggregate(octets, F.lit(0).cast("long"), lambda n, x: F.when(x.try_cast("int") < 256, n * 256 + x.try_cast("int")))
    date = F.when(m["layout"].isNotNull(), F.try_to_timestamp(m["text"], m["layout"])).cast("date")
    day = F.date_diff(date, F.lit(FIRST_DAY).cast("date")).cast("long")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    # A country code stays: 1 before ten digits, otherwise two digits after a plus.
    stays = F.when((kind == "phone") & m["text"].startswith("+"), F.when(digits.startswith("1"), 1).otherwise(2)).otherwise(0)
    local, is_ten = F.substr(digits, stays + 1), (kind == "phone") & (stays < 2)
    number = (
        F.when(kind == "ip", ip)
        .when((kind == "date") & day.between(0, DAYS[0] * DAYS[1] - 1), day)
        .when((kind == "card") & (F.right(digits, F.lit(1)) == luhn_digit(body)), body.try_cast("long"))
        .when(kind == "ssn", _ssn_number(digits))
        .when(is_ten, _phone_number(local))
        .when(kind == "phone", local.try_cast("long"))
    )
    length = F.length(digits) - F.when(kind == "card", 1).otherwise(stays)
    power = lambda n: F.pow(F.lit(10), F.floor(n)).cast("long")
    codes = _phone_range(local, 1)[1] * _phone_range(local, 4)[1]
    bound = lambda ip_bound, day_bound, ssn_bound, ten_bound, other: (
        F.when(kind == "ip", ip_bound).when(kind == "date", day_bound).when(kind == "ssn", ssn_bound).when(is_ten, ten_bound).otherwise(other).cast("long")
    )
    return F.struct(
        m["text"].alias("text"), kind.alias("kind"), digits.alias("digits"), m["layout"].alias("layout"), stays.alias("stays"), length.alias("length"),
        number.alias("number"), bound(1 << 16, DAYS[0], AREAS * GROUPS, codes, power(length / 2)).alias("a"), bound(1 << 16, DAYS[1], SERIALS, 10_000, power((length + 1) / 2)).alias("b"),
    )


def _written(m: Column, number: Column, key: str) -> Column:
    """The pseudonym for the match whose permuted number this is; the match itself if it has none."""
    kind = m["kind"]
    padded = F.lpad(number.cast("string"), m["length"], F.lit("0"))
    local = F.substr(m["digits"], m["stays"] + 1)
    octets = [F.shiftright(number, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    name = F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(m["text"])), 256), 1, 15))
    new = (
        F.when(kind == "email", F.concat(name, F.lit("@"), F.substring_index(m["text"], "@", -1)))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "date", F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int")), m["layout"]))
        .when(kind == "card", _refilled(m["text"], F.concat(padded, luhn_digit(padded))))
        .when(kind == "ssn", _refilled(m["text"], _ssn_digits(number)))
        .otherwise(_refilled(m["text"], F.concat(F.substr(m["digits"], F.lit(1), m["stays"]), F.when(m["stays"] < 2, _phone_digits(number, local)).otherwise(padded))))
    )
    return F.when((kind == "email") | number.isNotNull(), new).otherwise(m["text"])


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with pseudonyms in its ``text`` column, and their number in ``count``.

    ``key`` is the secret on which all pseudonyms depend. Numbers that aren't
    valid (wrong check digit, no such day, a day outside 1900 to 2069) stay.
    Null texts stay null, with a count of 0. A column already named ``count`` is
    replaced.
    """
    has_any = F.col(text).rlike(r"[0-9@]") & F.col(text).rlike(ANY)
    secret = lambda m: F.concat_ws(":", F.lit(key), m["kind"], m["length"])
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), count.lower())]
    # Each step is a column of its own, so that later ones can use it twice without doing it twice.
    steps = (
        docs.select((F.struct(*rest) if rest else F.lit(None)).alias("row"), F.col(text).alias("old"), F.when(has_any, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("found"))
        .withColumn("numbered", F.transform(F.transform("found", _recognised), _numbered))
        .withColumn("permuted", F.transform("numbered", lambda m: permuted(m["number"], m["a"], m["b"], secret(m))))
        .withColumn("new", F.zip_with("numbered", "permuted", lambda m, number: _written(m, number, key)))
    )
    joined = F.array_join(F.zip_with(F.split("old", ANY, -1), "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return steps.select(
        *[F.when(F.col("found").isNotNull(), joined).otherwise(F.col("old")).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != count.lower()],
        F.when(F.col("found").isNull(), 0).otherwise(changed).cast("long").alias(count),
    )
