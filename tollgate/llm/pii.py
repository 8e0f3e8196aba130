"""Personal data as format-preserving pseudonyms, in DataFrame expressions only.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates that
pass validation are permuted within their own format by a keyed Feistel network: a card number stays
a valid card number, a date a date.  The permutation depends on the key alone,
so equal values stay equal across documents and different ones stay different,
and only the holder of the key can link them back.  An e-mail address keeps its
shape and gets a keyed name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}+(?:\.\d{1,3}+){3}(?!\d|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
#: Groups of digits, 13 or more in all; a card number is one or more whole groups of them.
CARD = r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?![\w/])(?:[ -]\d++(?![\w/]))*+"
ANY = "|".join([EMAIL, ADDRESS, DATE, SECURITY, PHONE, CARD])
CARD_DIGITS = (13, 19)

#: Days from 1900-01-01 on that dates are permuted within: 250 times 292, up to November 2099.
FIRST_DAY, DAY_PARTS = "1900-01-01", (250, 292)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str) -> Column:
    """Keyed permutation of pairs (left, right) with ``0 <= left < left_size`` and ``0 <= right < right_size``.

    Each round adds a keyed hash of one part to the other, which can be undone
    in reverse order; so different pairs never meet.
    """

    def noise(part: Column, n: Column) -> Column:
        seed = F.concat_ws("|", key, F.lit(kind), left_size.cast("string"), n.cast("string"), part.cast("string"))
        return F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("bigint")

    def turn(s: Column, n: Column) -> Column:
        even = n % 2 == 0
        return F.struct(
            F.when(even, (s["l"] + noise(s["r"], n) % left_size) % left_size).otherwise(s["l"]).alias("l"),
            F.when(~even, (s["r"] + noise(s["l"], n) % right_size) % right_size).otherwise(s["r"]).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(n: Column) -> Column:
    return F.pow(F.lit(10.0), n).cast("bigint")


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    mixed = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), _power(half), _power(n - half), key, kind)
    return F.concat(F.lpad(mixed["l"].cast("string"), half, F.lit("0")), F.lpad(mixed["r"].cast("string"), n - half, F.lit("0")))


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    place = lambda i: F.length(_digits(F.substr(form, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substr(digits, place(i), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """Checksum of a card number; a valid one is a multiple of 10."""
    doubled = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda a, x: a + x)


def _card(value: Column, key: Column) -> Column:
    """A valid card number with another account number and the check digit that goes with it."""
    digits = _digits(value)
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _fill(value, F.concat(body, check.cast("string")))


def _cards(value: Column, key: Column) -> Column:
    """From left to right, runs of whole groups that are valid card numbers, whatever stands around them.

    Of several that begin together the one closest to the usual 16 digits counts.
    """

    def within(groups: Column) -> Column:
        def card(start: Column, end: Column) -> Column:
            joined = F.array_join(F.slice(groups, start + 1, end - start + 1), "")
            digits = _digits(joined)
            valid = F.when(F.length(digits).between(*CARD_DIGITS), luhn_sum(digits) % 10 == 0)
            return F.when(valid, F.struct(F.abs(F.length(digits) - 16).alias("unusual"), end.alias("end"), joined.alias("card")))

        def take(done: Column, start: Column) -> Column:
            near = F.sequence(start, F.least(start + CARD_DIGITS[1] - 1, F.size(groups) - 1))
            best = F.transform(F.array(F.array_min(F.transform(near, lambda end: card(start, end)))), lambda found: F.struct(
                (F.coalesce(found["end"], start) + 1).alias("next"),
                F.array_append(done["parts"], F.when(found.isNull(), groups[start]).otherwise(_card(found["card"], key))).alias("parts"),
            ))
            return F.when(start < done["next"], done).otherwise(best[0])

        none = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), none, take, lambda done: F.array_join(done["parts"], ""))

    # As a variable of a lambda, the groups are found once and not again for each of them.
    return F.transform(F.array(F.regexp_extract_all(value, F.lit(r"[ -]?\d+"), F.lit(0))), within)[0]


def _security(value: Column, key: Column) -> Column:
    """Numbers in use only: no area 000, 666 or from 900 on, no group 00, no serial 0000."""
    area, group, serial = (part.cast("int") for part in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    new = feistel(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898).cast("bigint"), F.lit(99 * 9999).cast("bigint"), key, "security")
    parts = (new["l"] + 1 + (new["l"] >= 665).cast("int"), F.floor(new["r"] / 9999) + 1, new["r"] % 9999 + 1)
    used = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(used, F.format_string("%03d-%02d-%04d", *(p.cast("bigint") for p in parts))).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The country code stays."""
    digits = _digits(value)
    code = F.length(digits) - 10
    return _fill(value, F.concat(F.substr(digits, F.lit(1), code), permute_digits(F.substr(digits, code + 1), key, "phone")))


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    size = F.lit(65536).cast("bigint")
    new = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, "address")
    octets = [F.floor(new["l"] / 256), new["l"] % 256, F.floor(new["r"] / 256), new["r"] % 256]
    return F.when(F.forall(part, lambda x: x < 256), F.concat_ws(".", *[o.cast("string") for o in octets])).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Dates with slashes or dots are read day first; with slashes, month first where only that is a date."""
    low, high = (F.lit(n).cast("bigint") for n in DAY_PARTS)
    out = value
    for form in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy"):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = feistel(F.floor(day / high), day % high, low, high, key, "date")
        date = F.date_add(F.lit(FIRST_DAY).cast("date"), (new["l"] * high + new["r"]).cast("int"))
        shape = "^" + form.replace(".", r"\.").replace("yyyy", r"\d{4}").replace("MM", r"\d\d").replace("dd", r"\d\d") + "$"
        out = F.when(value.rlike(shape) & day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), F.date_format(date, form)).otherwise(out)
    return out


def _email(value: Column, key: Column) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(value)), 256), 1, 16)
    return F.concat(F.lit("user-"), name, F.lit("@example.com"))


#: In this order; a value is of the first kind whose pattern it matches as a whole.
KINDS: list[tuple[str, str, Callable[[Column, Column], Column]]] = [
    ("email", EMAIL, _email),
    ("address", ADDRESS, _address),
    ("date", DATE, _date),
    ("security", SECURITY, _security),
    ("phone", PHONE, _phone),
    ("card", CARD, _cards),
]


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value, or the value itself where it fails validation."""
    out = value
    for _, pattern, change in reversed(KINDS):
        out = F.when(value.rlike(f"^(?:{pattern})$"), change(value, key)).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and n_pseudonyms, the number of values replaced.

    Everything between the values stays as it is.  A null text stays null, with 0.
    Whoever knows the ``key`` can undo the permutations, so it must be a secret.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    rows = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"))
    plain = ~F.coalesce(F.col("_text").rlike(r"\d|@"), F.lit(False))
    none = F.lit(None).cast("array<struct<old:string,new:string>>")
    found = F.regexp_extract_all("_text", F.lit(ANY), F.lit(0))
    pairs = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, F.lit(key)).alias("new")))
    rows = rows.withColumn("_found", F.when(plain, none).otherwise(pairs))
    new = F.concat(F.transform("_found", lambda p: p["new"]), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split("_text", ANY, -1), new, lambda a, b: F.concat(a, b)), "")
    changed = F.coalesce(F.size(F.filter("_found", lambda p: p["old"] != p["new"])), F.lit(0))
    text_now = F.when(F.coalesce(F.size("_found"), F.lit(0)) > 0, joined).otherwise(F.col("_text"))
    kept = [text_now.alias(c) if c == text else F.col("_doc")[c].alias(c) for c in docs.columns if c != "n_pseudonyms"]
    return rows.select(*kept, F.greatest(changed, F.lit(0)).cast("bigint").alias("n_pseudonyms"))
