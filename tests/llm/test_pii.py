"""All addresses and numbers here are made up for the tests or are public test numbers."""
import random
import re

from pyspark.sql import functions as F

from payrisk.llm.pii import find_spans, iban_valid, luhn_valid, personal_data, redact

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn_valid(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    return {(kind, *m.span()) for kind, (pattern, valid) in PLAIN.items() for m in re.finditer(pattern, text) if valid(m[0])}


def test_base_kinds_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "1", "12", "255", "256", "1.2.3.4", "x@y.z", "4111111111111111",
             "5500-0000-0000-0004", "+1 (555) 010-9999", "(", "é", "\U0001f600", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert {(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in PLAIN} == plain_spans(text), text


def test_checksums():
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert iban_valid("GB82 WEST 1234 5698 7654 32") and not iban_valid("GB83 WEST 1234 5698 7654 32")


def test_ibans_end_where_their_country_says():
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for iban in (german, german.replace(" ", ""), british):
        for after in ("", " BIC COBADEFFXXX", " EUR", " 12 March", ".", " " + british):
            for before in ("IBAN ", "AB12 "):
                spans = [s for s in find_spans(before + iban + after) if s["kind"] == "iban"]
                assert (spans[0]["start"], spans[0]["end"]) == (5, 5 + len(iban)), before + iban + after
                assert len(spans) == 1 + (british in after)
    assert not [s for s in find_spans("IBAN DE88 3704 0044 0532 0130 00 EUR") if s["kind"] == "iban"]


def test_context_decides_where_no_checksum_can():
    assert [s["kind"] for s in find_spans("SSN: 123-45-6789")] == ["ssn"]
    assert find_spans("part 123-45-6789") == []
    with_word, without = find_spans("server 10.0.0.1")[0], find_spans("version 10.0.0.1")[0]
    assert with_word["score"] > without["score"]


def test_column_functions_on_odd_texts(spark):
    texts = [None, "", "to a@b.co now", "9" * 100_000, "a" * 100_000 + "@", "a@b.c d@e.f", "0" * 10_000 + "1.2.3.4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("found", personal_data(F.col("text")))
    rows = docs.select("i", F.size("found").alias("n"), redact(F.col("text"), F.col("found")).alias("clean")).orderBy("i").collect()
    assert [r["n"] for r in rows] == [0, 0, 1, 0, 0, 2, 1]
    assert rows[2]["clean"] == "to <email> now" and rows[5]["clean"] == "<email> <email>"
    assert docs.limit(0).count() == 0
