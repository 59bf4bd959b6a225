"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Six kinds are found: e-mail addresses, IPv4 addresses, payment card numbers (Luhn checksum), phone
numbers, IBANs (mod-97 checksum) and US social security numbers, which have no checksum and so count
only with a telling word nearby.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("score", pa.float64())]))

#: Characters read on either side of a span for words that tell what it is.
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|write|mailto)\b", re.I | re.A),
    "ip": re.compile(r"\b(ip|address|host|server|login)\b", re.I | re.A),
    "card": re.compile(r"\b(card|credit|debit|visa|payment|cvv)\b", re.I | re.A),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax)\b", re.I | re.A),
    "iban": re.compile(r"\b(iban|bank|account|transfer)\b", re.I | re.A),
    "ssn": re.compile(r"\b(ssn|social security|tax id)\b", re.I | re.A),
}
#: Score of a confirmed span without and with a telling word nearby.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.6, 0.9),
          "iban": (0.9, 1.0), "ssn": (0.1, 0.8)}
MIN_SCORE = 0.5

# Repeats are possessive, and numbers begin where no digit precedes, so that each pattern reads a long
# text once; neither changes what matches.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
#: Characters of an IBAN by country: they tell where it ends when capitals or digits follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
             for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
OTHER_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Each domain with the longest run of local-part characters before it."""
    taken = 0
    for domain in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > taken and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield start, taken


def _ibans(text: str):
    taken = 0
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST.get(m[1], OTHER_IBAN_REST).match(text, m.end()) if m.start() >= taken else None
        if rest and iban_valid(text[m.start():rest.end()]):
            taken = rest.end()
            yield m.start(), taken


def _confirmed(text: str):
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]  # Python refuses to read very long numbers
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find_spans(text: str | None) -> list[dict]:
    """The spans of one text by start, then kind; positions count characters, the end is exclusive."""
    spans = []
    for kind, start, end in _confirmed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = SCORES[kind][bool(CONTEXT[kind].search(near))]
        if score >= MIN_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


@F.arrow_udf(SPAN_TYPE)
def personal_data(text: pa.Array) -> pa.Array:
    """Column function: the personal data in each text as an array of ``kind, start, end, score``.

    Null and empty texts have none. Spans of different kinds may overlap; those of one kind don't.
    """
    return pa.array([find_spans(t.as_py()) for t in text], ARROW_TYPE)


def redact(text, spans):
    """Column: the text with each span replaced by its kind in angle brackets.

    Of overlapping spans the first is replaced and the others are left out.
    """
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(
        F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), x["kind"],
                 F.lit(">")).alias("done"), x["end"].alias("at")))
    return F.aggregate(spans, state, step, lambda s: F.concat(
        s["done"], F.substring(text, s["at"] + 1, F.length(text))))
