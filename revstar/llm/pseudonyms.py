"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

Values are permuted by a Feistel network over their own format: a card number
becomes another card number with a valid check digit, a date another date. The
same value always gets the same pseudonym, so records stay linked across
documents, and whoever holds the key can undo it. Native expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let, replace_matches

ROUNDS = 8
_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_IP = r"(?<![\p{L}\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
#: Addresses of single networks begin with 2, 3 or f. Either all eight groups are there or a double colon.
_GROUP = "[0-9A-Fa-f]{1,4}"
_IP6 = (rf"(?<![\p{{L}}\p{{N}}:.])[23Ff][0-9A-Fa-f]{{3}}:(?:(?:{_GROUP}:){{6}}{_GROUP}"
        rf"|(?:{_GROUP}:){{0,5}}:(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![\p{{L}}\p{{N}}]|:[0-9A-Fa-f:])")
_DATE = (r"(?<![\d./-])(?:19|20)\d\d(?:" + "|".join(rf"{sign}(?:0[1-9]|1[0-2]){sign}(?:0[1-9]|[12]\d|3[01])" for sign in ("-", "/", r"\."))
         + r")(?![\d-]|[./]\d)")
_D, _M = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])"
_WRITTEN_DATE = (rf"(?<![\d./-])(?:{_D}\.{_M}\.|{_D}-{_M}-|{_M}/{_D}/|{_D}/{_M}/)(?:19|20)\d\d(?![\d-]|[./]\d)")
_MONTH = ("(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sept?(?:ember)?|oct(?:ober)?"
          r"|nov(?:ember)?|dec(?:ember)?)\b\.?")
_NAMED_DATE = (rf"(?<![\p{{L}}\d./-])(?:{_D}(?:st|nd|rd|th)?(?: of)?[ -]{_MONTH}|{_MONTH} {_D}(?:st|nd|rd|th)?),?[ -](?:19|20)\d\d"
               r"(?![\p{L}\d])")
_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_TRUNK = r"(?:[ .-]?\(0\))?"
#: A further digit of a phone number, unless a card number starts there.
_NEXT = r"(?:(?!(?<=\d)[ ]\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{5})(?!\d))[ .()/-]{0,3}\d)"
#: Where a country's numbers have one length, a match ends there. Elsewhere it ends with the first group that
#: makes ten digits, so a shorter number may take in a plain number right behind it.
_PHONE = (rf"(?<![\d+])\+(?:(?:(?:[17]|44{_TRUNK}){_NEXT}{{10}}|(?:3[134]|4[18]|61|351){_TRUNK}{_NEXT}{{9}}"
          rf"|(?:4[57]|65|852){_NEXT}{{8}})(?!\d)"
          rf"|{_CODE}{_TRUNK}(?:{_NEXT}{{10,14}}?|{_NEXT}{{6,9}})(?!\d|[.-]\d))")
#: Numbers without a country: North American ones, and those that begin with a zero. Three groups with mere spaces
#: between may count anything, so they need a word for telephone before them; what follows "ISBN" is a book.
_NATIONAL = (r"(?<![\d+-])(?<!\d[.,])(?<!(?i:isbn)(?:-10)?[: ]{0,2})(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?\d{3}[ .-]|[2-9]\d\d(?:[.-]\d{3}[ .-]"
             r"| \d{3}[.-]|(?<=(?i:phone|tel|call|fax|mobile|cell|ring|dial)(?i: no| number)?[.: ]{1,3}(?:1[ .-])?\d{3}) \d{3} ))\d{4}(?!\d|-\d)"
             r"|\(?0[1-9](?:(?:(?:\) ?|[ ./-]| / )?\d){8,10}?|(?:(?:\) ?|[ ./-]| / )?\d){7})(?!\d|[./-]\d))")
#: What stays of a phone number.
_HEAD = rf"^(?:\+{_CODE}{_TRUNK}|\(?0|1[ .-])?"
#: Lengths of account numbers after the country and its check digits.
_IBAN_SIZES = {
    11: "NO", 12: "BE", 14: "DK FO FI GL NL FK SD", 15: "MK SI", 16: "AT BA EE KZ LT LU XK MN", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "LY PT ST", 22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU"}
_IBAN = (r"(?<![\p{L}\p{N}])(?:" + "|".join(rf"(?:{lands.replace(' ', '|')})\d\d(?:[ ]?[A-Z0-9]){{{size}}}"
                                          for size, lands in _IBAN_SIZES.items()) + r")(?![\p{L}\p{N}])")
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Numbers of the length usual for their first digits, from any group of a digit run on, and longer ones.
_USUAL_CARD = (r"(?<!\d)(?=((?:(?:4\d|5[1-5]|2[2-7]|35|6\d)(?:[ -]?\d){14}|3[47](?:[ -]?\d){13}|3[0689](?:[ -]?\d){12})"
               r"(?!\d)))")
_LONG_CARD = r"(?<!\d)(?=([4-6](?:[ -]?\d){12,18}(?!\d)))"
#: Whatever may hold personal data, besides card numbers; what a match is gets decided by ``pseudonym``.
PERSONAL = "|".join((_EMAIL, _IBAN, _IP, _IP6, _DATE, _WRITTEN_DATE, _NAMED_DATE, _PHONE, _SOCIAL, _NATIONAL))


def _keyed(key: Column | str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(key: Column | str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """A keyed permutation of pairs (left < lefts, right < rights), as a struct (l, r).

    Each round adds a keyed function of one half to the other half, modulo the
    other's size, which can be undone step by step.
    """
    def step(pair: Column, turn: Column) -> Column:
        moved = (pair["l"] + _keyed(key, turn, lefts, rights, pair["r"]) % lefts) % lefts
        return let(moved, lambda l: F.struct(
            l.alias("l"), ((pair["r"] + _keyed(key, -turn, lefts, rights, l) % rights) % rights).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step)


def permute_digits(key: Column | str, digits: Column) -> Column:
    """Another digit string of the same length (2 to 36 digits)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(key, F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half))
    return let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                        F.lpad(p["r"].cast("string"), size - half, "0")))


def _luhn_sum(digits: Column) -> Column:
    """Sum of the check algorithm with the last digit counted once."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit.cast("int"))

    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)), value)
    return F.aggregate(each, F.lit(0), lambda total, one: total + one)


def _new_card(key: Column | str, digits: Column) -> Column:
    """Permute all but the last digit, then set that to make the number valid."""
    body = permute_digits(key, F.substr(digits, F.lit(1), F.length(digits) - 1))
    return let(body, lambda b: F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))


def card_numbers(text: Column) -> Column:
    """The numbers in ``text`` with a valid check digit, also next to other digits such as an expiry date."""
    def valid(pattern: str, group: int) -> Column:
        return F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                        lambda one: _luhn_sum(F.regexp_replace(one, "[^0-9]", "")) % 10 == 0)

    return let(valid(_USUAL_CARD, 1), lambda usual: F.array_distinct(F.concat(usual, F.filter(
        F.concat(valid(_LONG_CARD, 1), valid(_CARD, 0)),
        lambda one: ~F.exists(usual, lambda part: one.contains(part))))))


def _personal_in(text: Column) -> Column:
    """``PERSONAL`` and the card numbers of a text as one pattern."""
    with_cards = let(card_numbers(text), lambda cards: F.when(F.size(cards) > 0, F.concat(
        F.lit(PERSONAL + r"|(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))).otherwise(PERSONAL))
    return F.when(text.rlike(_CARD), with_cards).otherwise(PERSONAL)


def _into_format(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced one by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(
        F.regexp_extract_all(match, F.lit("(?s)."), F.lit(0)), start,
        lambda done, one: F.when(one.rlike("[0-9]"), F.struct(
            F.concat(done["out"], F.substr(digits, done["next"], F.lit(1))).alias("out"),
            (done["next"] + 1).alias("next"))).otherwise(
            F.struct(F.concat(done["out"], one).alias("out"), done["next"].alias("next"))))["out"]


def _new_email(key: Column | str, address: Column) -> Column:
    """Letters become letters and digits digits before the @; the mail host stays."""
    name = F.substring_index(address, "@", 1)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def other(one: Column, place: Column) -> Column:
        number = _keyed(key, place, F.lower(address))
        return (F.when(one.rlike("[0-9]"), (number % 10).cast("string"))
                .when(one.rlike(r"\p{L}"), F.substr(F.lit(letters), (number % 26 + 1).cast("int"), F.lit(1)))
                .otherwise(one))

    return F.concat(F.array_join(F.transform(F.regexp_extract_all(name, F.lit("(?s)."), F.lit(0)), other), ""),
                    F.lit("@"), F.substring_index(address, "@", -1))


def _new_ip(key: Column | str, address: Column) -> Column:
    part = F.split(address, r"\.")
    octet = lambda i: F.element_at(part, i).cast("long")
    pair = feistel(key, octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), F.lit(65536), F.lit(65536))
    return let(pair, lambda p: F.concat_ws(".", *[x.cast("int").cast("string") for x in (
        F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))


def _new_ip6(key: Column | str, address: Column) -> Column:
    """Another address with the same first group, written in full; all spellings of an address get the same one."""
    half = lambda at: F.filter(F.split(F.coalesce(F.get(F.split(F.lower(address), "::"), F.lit(at)), F.lit("")), ":"),
                               lambda group: group != "")
    groups = let(F.struct(half(0).alias("a"), half(1).alias("b")), lambda both: F.concat(
        both["a"], F.array_repeat(F.lit("0"), 8 - F.size(both["a"]) - F.size(both["b"])), both["b"]))
    whole = F.array_join(F.transform(groups, lambda group: F.lpad(group, 4, "0")), "")
    number = lambda digits, at: F.conv(F.substring(digits, at, 14), 16, 10).cast("long")
    size = F.lit(1 << 56)

    def written(digits: Column) -> Column:
        moved = let(feistel(key, number(digits, 5), number(digits, 19), size, size), lambda p: F.concat(
            F.substring(digits, 1, 4), *[F.lpad(F.lower(F.hex(p[x])), 14, "0") for x in ("l", "r")]))
        return F.array_join(F.regexp_extract_all(moved, F.lit("[0-9a-f]{4}"), F.lit(0)), ":")

    return let(whole, written)


def _new_date(key: Column | str, date: Column) -> Column:
    """Another day of the 65,536 from 1900-01-01 on; impossible days stay as they are."""
    day = F.datediff(F.try_to_date(date, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    moved = let(feistel(key, F.floor(day / 256), day % 256, F.lit(256), F.lit(256)), lambda p: F.date_format(
        F.date_add(F.lit("1900-01-01").cast("date"), (p["l"] * 256 + p["r"]).cast("int")), "yyyy-MM-dd"))
    return F.when((day >= 0) & (day < 65536), moved).otherwise(date)


def _new_written_date(key: Column | str, date: Column) -> Column:
    """The pseudonym of the same day in ISO form, written like ``date``.

    With slashes the month comes first, unless that number is too high for one.
    """
    part, sign = F.regexp_extract_all(date, F.lit("[0-9]+"), F.lit(0)), F.regexp_extract(date, "[./-]", 0)
    one, two, year = (F.get(part, F.lit(i)) for i in range(3))
    month_first = (sign == "/") & (one.cast("int") <= 12)
    iso = F.concat_ws("-", year, F.lpad(F.when(month_first, one).otherwise(two), 2, "0"),
                      F.lpad(F.when(month_first, two).otherwise(one), 2, "0"))
    width = F.least(F.length(one), F.length(two))

    def written(new: Column) -> Column:
        short = lambda at: let(F.substr(new, F.lit(at), F.lit(2)).cast("int").cast("string"),
                               lambda x: F.lpad(x, F.greatest(F.length(x), width), "0"))
        day, month = short(9), short(6)
        return F.concat(F.when(month_first, month).otherwise(day), sign, F.when(month_first, day).otherwise(month), sign,
                        F.substr(new, F.lit(1), F.lit(4)))

    return F.when(F.try_to_date(iso, "yyyy-MM-dd").isNull(), date).otherwise(let(_new_date(key, iso), written))


def _new_named_date(key: Column | str, date: Column) -> Column:
    """The pseudonym of the same day in ISO form, with its month's name as long as before."""
    day, year = F.regexp_extract(date, r"(?<!\d)\d\d?(?!\d)", 0), F.right(date, F.lit(4))
    month = F.regexp_extract(date, r"(?i)(?<!\p{L})(?!of|st|nd|rd|th)\p{L}{3,}", 0)
    iso = F.date_format(F.try_to_date(F.concat_ws(" ", day, F.initcap(F.left(month, F.lit(3))), year), "d MMM yyyy"), "yyyy-MM-dd")

    def written(new: Column) -> Column:
        name = F.date_format(new.cast("date"), "MMMM")
        name = F.when((F.length(month) > 4) | F.lower(month).isin("may", "june", "july"), name).otherwise(F.left(name, F.lit(3)))
        number = F.date_format(new.cast("date"), "d")
        ending = (F.when(number.isin("1", "21", "31"), "st").when(number.isin("2", "22"), "nd")
                  .when(number.isin("3", "23"), "rd").otherwise("th"))
        dayless = F.regexp_replace(date, r"(?<!\d)\d\d?(?!\d)(?:st|nd|rd|th)?", "\u0001")
        place = F.concat(F.left(dayless, F.length(dayless) - 4), F.left(new, F.lit(4)))
        return F.replace(F.replace(place, month, name), F.lit("\u0001"),
                         F.concat(number, F.when(date.rlike(r"\d(?:st|nd|rd|th)"), ending).otherwise("")))

    return F.when(iso.isNull(), date).otherwise(let(_new_date(key, iso), written))


def _rest_by_97(account: Column) -> Column:
    """Remainder of a number in which letters count as 10 to 35."""
    return F.aggregate(F.regexp_extract_all(account, F.lit("[A-Z0-9]"), F.lit(0)), F.lit(0), lambda rest, one: F.when(
        one.rlike("[0-9]"), rest * 10 + F.ascii(one) - 48).otherwise(rest * 100 + F.ascii(one) - 55) % 97)


def _new_iban(key: Column | str, number: Column) -> Column:
    """Another account of the same country with valid check digits; letters stay, and so does an invalid number."""
    land, account = F.substring(number, 1, 2), F.substr(number, F.lit(5))
    other = let(permute_digits(key, F.regexp_replace(account, "[^0-9]", "")), lambda new: _into_format(account, new))
    moved = let(other, lambda new: F.concat(
        land, F.lpad((98 - _rest_by_97(F.concat(new, land, F.lit("00")))).cast("string"), 2, "0"), new))
    return F.when(_rest_by_97(F.concat(account, F.substring(number, 1, 4))) == 1, moved).otherwise(number)


def _new_phone(key: Column | str, number: Column) -> Column:
    """Another number of the same country."""
    head = F.regexp_extract(number, _HEAD, 0)
    rest = F.substr(number, F.length(head) + 1)
    return F.concat(head, let(permute_digits(key, F.regexp_replace(rest, "[^0-9]", "")), lambda new: _into_format(rest, new)))


def pseudonym(key: Column | str, match: Column) -> Column:
    """The pseudonym of one match of ``PERSONAL`` or one card number."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(match.contains("@"), _new_email(key, match))
            .when(match.rlike(f"^(?:{_IP})$"), _new_ip(key, match))
            .when(match.rlike(f"^(?:{_IP6})$"), _new_ip6(key, match))
            .when(match.rlike(f"^(?:{_DATE})$"), let(_new_date(key, F.translate(match, "./", "--")), lambda new: F.replace(
                new, F.lit("-"), F.substring(match, 5, 1))))
            .when(match.rlike(f"^(?:{_NAMED_DATE})$"), _new_named_date(key, match))
            .when(match.rlike(f"^(?:{_WRITTEN_DATE})$"), _new_written_date(key, match))
            .when(match.rlike("^[A-Z]"), _new_iban(key, match))
            .when(match.startswith("+"), _new_phone(key, match))
            .when(match.rlike(f"^(?:{_SOCIAL})$"), let(permute_digits(key, digits), lambda new: _into_format(match, new)))
            .when(F.length(digits) < 13, _new_phone(key, match))
            .otherwise(let(_new_card(key, digits), lambda new: _into_format(match, new))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns as they are.

    Mail addresses, IPv4 and IPv6 addresses, dates from 1900 to 2079 (in numbers or
    with an English month), international and national phone numbers, social
    security numbers, and IBANs and card numbers with a valid check digit are
    replaced. NULL and empty texts stay. Texts without a digit or @ can't hold
    any of these and pass unread. The key is read from a table of one row, so that
    query plans and event logs don't show it.
    """
    text, held = F.col("text"), "_" * max(map(len, docs.columns)) + "key"
    secret = docs.sparkSession.sql("SELECT secret FROM VALUES (:key) AS held(secret)", {"key": key}).scalar()
    new = let(_personal_in(text), lambda pattern: replace_matches(text, pattern, lambda match: pseudonym(F.col(held), match)))
    return (docs.withColumn(held, secret).withColumn("text", F.when(text.rlike("[0-9@]"), new).otherwise(text)).drop(held))
