"""All numbers, names and addresses here are made up for the test."""

import datetime as dt
import ipaddress
import re

from pyspark.sql import functions as F
from rows import ODD, documents

from revstar.llm.pseudonyms import feistel, permute_digits, pseudonymise


def _valid(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def test_permutation_has_no_collision(spark):
    all3 = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    got = [r[0] for r in all3.select(permute_digits("k", F.col("d"))).collect()]
    assert sorted(got) == [f"{i:03d}" for i in range(1000)] and got != sorted(got)
    pairs = spark.range(5 * 7).select(feistel("k", F.col("id") % 5, F.floor(F.col("id") / 5), F.lit(5), F.lit(7)))
    assert len({tuple(r[0]) for r in pairs.collect()}) == 35


def test_formats_and_links(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004"]
    texts = [f"Pay {cards[0]}, then {cards[1]} or {cards[2]}; not 4111111111111112.",
             "Born 1984-02-29, not 1983-02-29 (v1.2.3.4 or 10.0.0.255).", "Ring +1 (017) 555-7713 or 078-05-1120.",
             "une.92@mail6.example.com wrote 4111111111111111, UNE.92@mail6.example.com too."]
    docs = documents(spark, texts)
    one, two, three, four = (r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect())
    found = re.findall(r"\d[\d -]+\d", one)
    digits = [re.sub(r"\D", "", x) for x in found]
    assert digits[0] == digits[1] != cards[0] and all(map(_valid, digits[:3])) and digits[3] == "4111111111111112"
    assert re.fullmatch(r"Pay \d{16}, then \d{4} \d{4} \d{4} \d{4} or \d{4}-\d{4}-\d{4}-\d{4}; not 4111111111111112\.", one)
    day, address = re.fullmatch(r"Born (\S+), not 1983-02-29 \(v1\.2\.3\.4 or (\S+)\)\.", two).groups()
    assert dt.date.fromisoformat(day) != dt.date(1984, 2, 29) and address != "10.0.0.255"
    assert all(0 <= int(x) < 256 for x in address.split("."))
    assert re.fullmatch(r"Ring \+1 \(\d{3}\) \d{3}-\d{4} or \d{3}-\d\d-\d{4}\.", three) and "7713" not in three
    assert re.match(r"([a-z]{3}\.\d\d@mail6\.example\.com) wrote (\d{16}), \1 too", four) and digits[0] in four
    assert pseudonymise(docs, "other key").first().text != one


def _masked(spark, texts):
    return [r.text for r in pseudonymise(documents(spark, texts), "k").orderBy("doc_id").collect()]


def test_phone_numbers_end_before_the_next_value(spark):
    phone, abroad = "+1 (826) 555-4081", "+49 30 123456"
    alone, after_ip, after_number, joined, other, other_ip, trunk, plain = _masked(spark, [
        phone, f"{phone} 190.137.223.204", f"{phone} 120 pages", "+18265554081", abroad, f"{abroad} 190.137.223.204",
        "+44 (0)20 7946 0958", "+44 20 7946 0958"])
    assert alone != phone and after_number == f"{alone} 120 pages" and joined == re.sub(r"[^\d+]", "", alone)
    for own, both in ((alone, after_ip), (other, other_ip)):
        assert both.startswith(own + " ") and re.fullmatch(r"\d+(\.\d+){3}", both[len(own) + 1:])
        assert not both.endswith("137.223.204")
    assert trunk.replace("(0)", "") == plain != "+44 20 7946 0958"


def test_card_numbers_beside_other_digits(spark):
    card = "4111 1111 1111 1111"
    alone, expiry, code, counted, two = _masked(spark, [card, f"{card} 12/27", f"{card} 123", "2 4111111111111111", f"{card} {card}"])
    assert alone != card and _valid(alone.replace(" ", ""))
    assert (expiry, code, counted, two) == (f"{alone} 12/27", f"{alone} 123", "2 " + alone.replace(" ", ""), f"{alone} {alone}")


def test_written_dates_national_phones_and_ibans(spark):
    texts = ["1984-12-03", "03.12.1984", "12/03/1984", "31.02.1984", "+1 (509) 555-6973", "(509) 555-6973", "509-555-6973",
             "+49 171 1234567", "0171 1234567", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000 EUR",
             "DE88 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]
    iso, dots, slashes, never, abroad, home, hyphens, mobile, zero, iban, joined, wrong, letters = _masked(spark, texts)
    year, month, day = iso.split("-")
    assert iso != texts[0] and (dots, slashes) == (f"{day}.{month}.{year}", f"{month}/{day}/{year}")
    assert (never, wrong) == (texts[3], texts[11])
    digits = lambda x: re.sub(r"\D", "", x)
    assert home != texts[5] and digits(abroad) == "1" + digits(home) == "1" + digits(hyphens)
    assert zero != texts[8] and digits(mobile)[2:] == digits(zero)[1:]
    assert joined == iban.replace(" ", "") + " EUR" and letters[5:9] == "WEST"
    for new, old in ((iban, texts[9]), (letters, texts[12])):
        whole = new.replace(" ", "")
        assert new != old and int("".join(str(int(c, 36)) for c in whole[4:] + whole[:4])) % 97 == 1


def test_dates_with_names_or_slashes(spark):
    iso, slashes, short, long, ordinal, never = _masked(spark, [
        "1984-01-05", "on 1984/01/05.", "5 Jan 1984", "January 5, 1984", "the 5th of January 1984", "31 February 1984"])
    day = dt.date.fromisoformat(iso)
    assert day != dt.date(1984, 1, 5) and slashes == f"on {day:%Y/%m/%d}."
    assert short == f"{day.day} {day:%b %Y}" and long == f"{day:%B} {day.day}, {day.year}"
    assert re.fullmatch(rf"the {day.day}(st|nd|rd|th) of {day:%B %Y}", ordinal) and never == "31 February 1984"


def test_long_ip_addresses(spark):
    short, full, local, code = _masked(spark, ["2001:db8::ff00:42:8329", "from 2001:0DB8:0000:0000:0000:FF00:0042:8329.",
                                               "fe80::1", "std::vector<int> a1::b2, 12:30:45"])
    assert full == f"from {short}." and ipaddress.ip_address(short) != ipaddress.ip_address("2001:db8::ff00:42:8329")
    assert ipaddress.ip_address(local) != ipaddress.ip_address("fe80::1") and code == "std::vector<int> a1::b2, 12:30:45"


def test_plain_number_groups_stay(spark):
    plain = ["200 300 4000 units", "ISBN 0306406157", "ISBN-10: 0306406157", "version 1984.12.03.7"]
    *same, called = _masked(spark, [*plain, "phone: 509 555 6973"])
    assert same == plain and re.fullmatch(r"phone: \d{3} \d{3} \d{4}", called) and "555 6973" not in called


def test_plans_hide_the_key(spark, capsys):
    pseudonymise(documents(spark, ["1984-12-03"]), "hidden-for-test").explain("extended")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "hidden-for-test" not in shown


def test_odd_rows_stay(spark):
    docs = documents(spark, ODD)
    got = pseudonymise(docs, "k")
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ODD
    assert pseudonymise(docs.limit(0), "k").count() == 0
