"""Format-preserving pseudonyms for personal data, in column expressions only.

Numbers and dates are permuted by a keyed Feistel network within their own
format: a card number stays one (and keeps its check digit right), a date
stays a date. Equal values get equal pseudonyms in every document, different
ones different pseudonyms, and without the key nobody can go back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
FIRST_DAY, CYCLE = "1800-01-01", (189, 773)  # 400 years have 189 * 773 days

# A space inside a number: no address, date, phone or identity number begins behind it.
GAP = (r"(?: (?!(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d\d(?!\d)|\d\d/\d\d(?!\d)|\d\d\.\d\d\.\d{4}|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
       r"|\d{3}-\d\d-\d{4}(?!\d)))")
# How many digits cards have, the most common numbers first.
CARD_SIZES = (16, 15, 19, 14, 13, 18, 17)
# What names of people and sites are made of, in any script.
NAME = r"\p{L}\p{M}\p{N}"
# What to look for; the first kind that fits at a place wins.
KINDS = {
    "email": rf"(?<![{NAME}_.%+-])[{NAME}_.%+-]++@[{NAME}-]++(?:\.[{NAME}-]++)++",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)",
    "date": r"(?<![\w.-])\d{4}-\d\d-\d\d(?![\w-])|(?<![\w./])\d\d([./])\d\d\1\d{4}(?!\w)",
    # In one piece, in the groups printed on cards, or in any others; more than 19 digits are several cards.
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?<mark>[ -])(?:\d{4}\k<mark>\d{4}\k<mark>\d{4}(?:\k<mark>\d{3}(?![.-]?\d))?|\d{6}\k<mark>\d{4,5})"
            rf"|\d(?:(?:-|{GAP})?\d){{15}}(?=(?:[ -]\d)(?:[ -]?\d){{3}})|\d(?:(?:-|{GAP})?\d){{12,18}})(?!\w)",
    # First countries whose numbers all have 10 or 9 digits, then the others, with 15 at most.
    "phone": r"(?<!\w)\+(?:(?:1|7|91)(?:[ .()-]{0,2}\d){10}|(?:3[134]|4[18]|61)(?:[ .()-]{0,2}\d){9})(?!\w)"
             rf"|(?<!\w)\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d\d(?:(?:(?:[.-]|{GAP})(?=\d\d))?\d){{2,11}}(?!\w)"
             r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)",
    "number": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
}
# The date's back reference counts groups over the whole pattern: it is the first one.
PATTERN = "|".join(KINDS.values())


def permute(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """Keyed permutation of all pairs below (``lefts``, ``rights``); returns a struct of ``l`` and ``r``."""
    def mixed(value: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), lefts, rights, turn, value), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state.l + mixed(state.r, i)) % lefts).otherwise(state.l).alias("l"),
            F.when(even, state.r).otherwise((state.r + mixed(state.l, i)) % rights).alias("r"))

    begin = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    sides = [F.pow(F.lit(10.0), n).cast("long") for n in (half, size - half)]
    pair = permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size), *sides, key, kind)
    return _with(pair, lambda p: F.concat(F.lpad(p.l.cast("string"), half, F.lit("0")),
                                          F.lpad(p.r.cast("string"), size - half, F.lit("0"))))


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it in several places."""
    return F.transform(F.array(value), use)[0]


def check_sum(digits: Column, size: Column) -> Column:
    """Sum of the digits before the last of ``size``, every other one doubled, as check digits are computed."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when((size - i) % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), size - 1), F.lit(0), add)


def permute_card(digits: Column, key: str) -> Column:
    """A valid card number becomes a valid one, an invalid one stays as far from valid as it was."""
    size = F.length(digits)
    last = F.substring(digits, size, F.lit(1)).cast("int")
    return _with(permute_digits(F.substring(digits, F.lit(1), size - 1), key, "card"), lambda body: F.concat(
        body, F.pmod(check_sum(digits, size) + last - check_sum(body, size), F.lit(10)).cast("string")))


def card_in(found: Column) -> Column:
    """The card at the start of ``found``: it ends behind a group where its check digit is right, else after 16 digits."""
    def valid(card: Column) -> Column:
        return _with(F.regexp_replace(card, r"\D", ""), lambda d: F.pmod(
            check_sum(d, F.length(d)) + F.substring(d, F.length(d), F.lit(1)).cast("int"), F.lit(10)) == 0)

    ends = F.array(*[F.regexp_extract(found, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in CARD_SIZES])
    return _with(F.filter(ends, lambda card: card != ""), lambda cards: F.coalesce(
        F.get(F.filter(cards, valid), F.lit(0)), F.when(F.length(F.regexp_replace(cards[0], r"\D", "")) == 16, cards[0]), found))


def into_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order, by ``digits``."""
    def place(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(found, F.lit(1), i), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, before + 1, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(found, ""), place), "")


def permute_date(found: Column, key: str) -> Column:
    """Another day of the 400 years from 1800 in the same notation; null if it isn't one of these days."""
    iso = found.rlike(r"^\d{4}-")
    mark = F.substring(found, 3, 1)
    day = F.coalesce(*[F.try_to_timestamp(found, F.lit(f)).cast("date")
                       for f in ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")])
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    a, b = CYCLE
    pair = permute(F.floor(number / b), number % b, F.lit(a), F.lit(b), key, "date")
    new = _with(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p.l * b + p.r).cast("int")))
    # A date that has no month in front has its day there.
    month_first = F.try_to_timestamp(found, F.lit("MM/dd/yyyy")).isNotNull()
    shown = _with(new, lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd"))
                  .when(mark == ".", F.date_format(d, "dd.MM.yyyy"))
                  .when(month_first, F.date_format(d, "MM/dd/yyyy")).otherwise(F.date_format(d, "dd/MM/yyyy")))
    return F.when((number >= 0) & (number < a * b), shown)


def permute_address(found: Column, key: str) -> Column:
    """Another IPv4 address."""
    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    side = F.lit(65536)
    return _with(permute(part[0] * 256 + part[1], part[2] * 256 + part[3], side, side, key, "address"), lambda p:
                 F.concat_ws(".", F.floor(p.l / 256), p.l % 256, F.floor(p.r / 256), p.r % 256))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one finding. What looks like a date but is none stays as it is."""
    is_kind = {k: found.rlike(f"^(?:{p})$") for k, p in KINDS.items()}
    named = F.sha2(F.concat(F.lit(key + "|email|"), F.lower(found)), 256)
    site = F.sha2(F.concat(F.lit(key + "|site|"), F.lower(F.substring_index(found, "@", -1))), 256)
    # The code of a country stays, so that the number remains one of that country.
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    own = F.substring(found, F.length(code) + 1, F.length(found))
    return F.when(is_kind["email"], F.concat(F.lit("u"), F.substring(named, 1, 12), F.lit("@s"),
                                             F.substring(site, 1, 8), F.lit(".invalid"))) \
        .when(is_kind["address"], permute_address(found, key)) \
        .when(is_kind["date"], F.coalesce(permute_date(found, key), found)) \
        .when(is_kind["card"], _with(card_in(found), lambda card: F.concat(
            into_format(card, permute_card(F.regexp_replace(card, r"\D", ""), key)),
            F.substring(found, F.length(card) + 1, F.length(found))))) \
        .otherwise(F.concat(code, into_format(own, permute_digits(F.regexp_replace(own, r"\D", ""), key, "phone"))))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and ``n_replaced`` added.

    E-mail addresses, IPv4 addresses, dates, card, phone and identity numbers
    are found by their form. An e-mail address becomes a keyed name at a keyed
    site. A null text stays null, with nothing replaced. A column that is named
    ``n_replaced`` already is replaced.
    """
    where = F.col(text)
    found = F.regexp_extract_all(where, F.lit(PATTERN), F.lit(0))
    rest = F.split(where, PATTERN)
    new = F.concat(F.transform(F.col("__found"), lambda m: pseudonym(m, key)), F.array(F.lit("")))
    joined = F.array_join(F.flatten(F.zip_with(rest, new, lambda a, b: F.array(a, b))), "")
    # Every kind has an @ or two digits with at most one mark between them; other texts skip the long pattern.
    kept = docs.drop(*[c for c in docs.columns if c.lower() in ("n_replaced", "__found")])
    return kept.withColumn("__found", F.when(where.rlike(r"@|\d[ .-]?\d"), found)) \
        .withColumn("n_replaced", F.coalesce(F.greatest(F.size("__found"), F.lit(0)), F.lit(0))) \
        .withColumn(text, F.when(F.col("n_replaced") > 0, joined).otherwise(where)) \
        .drop("__found")
