"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a Spark expression, so finding and masking run inside the scan
without a shuffle or a Python process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.spans import let, listed, matches

#: The patterns use possessive quantifiers and look-behinds so that long runs of one kind of character cost linear
#: time and no stack; they match what the plain forms in the comments match.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # four runs of digits with single dots between
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # whole runs of digits with single spaces or hyphens between, of 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # country code, check digits and 11 to 30 more characters, single spaces allowed
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    # a US social security number; nothing but its surroundings can confirm it
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = tuple(PATTERNS)
#: Characters that every match of a kind holds.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
#: Score of a confirmed span without further evidence.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
#: Words shortly before a span that speak for its kind, and words that speak against any kind.
SUPPORT = {
    "email": "mail|contact|write|address", "ip": r"\bip\b|host|server|login|client", "card": "card|visa|credit|pay",
    "phone": "phone|call|tel|mobile|fax|whatsapp", "iban": "iban|account|bank|transfer",
    "ssn": "ssn|social|security",
}
AGAINST = r"version|release|build|isbn|order|invoice|serial"
CONTEXT = 40
#: Kinds that count at any score; others need ``least``.
CERTAIN = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an IBAN's number: its first four characters moved to the end, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), add)


def _confirmed(kind: str, match: Column) -> Column:
    """What a match must pass besides its pattern."""
    if kind == "ip":
        return match.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))"
                           r"(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))){3}\z")
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    return F.lit(True)


def _scored(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind with their scores."""
    def score(m: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1,
                                     F.least(m["start"], F.lit(CONTEXT))))
        value = (F.lit(PRIOR[kind]) + F.when(before.rlike(SUPPORT[kind]), 0.3).otherwise(0.0)
                 - F.when(before.rlike(AGAINST), 0.3).otherwise(0.0))
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        F.round(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)), 2).alias("score"))
    confirmed = F.filter(matches(text, PATTERNS[kind], NEEDS.get(kind)), lambda m: _confirmed(kind, m["match"]))
    return F.transform(confirmed, score)


def private_spans(text: Column, least: float = 0.5) -> Column:
    """Array of (kind, start, end, score), by kind as in ``KINDS``, then by start.

    A null text has none. Spans of different kinds may overlap.
    """
    found = []
    for kind in KINDS:
        spans = _scored(text, kind)
        found.append(spans if kind in CERTAIN else F.filter(spans, lambda s: s["score"] >= least))
    return F.concat(*found)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and its ``private`` spans; repeated rows and null ids stay as they are."""
    return docs.select(F.col(id_col), private_spans(F.col(text_col)).alias("private"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first, longest one counts."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("past"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        return F.struct(
            F.when(apart, F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                   F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], -s["past"]).alias("at"))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = F.aggregate(order, start, add, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text."""
    text = F.col(text_col)
    return docs.withColumn(text_col, let(private_spans(text), lambda spans: masked(text, spans)))


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each certain kind, a digest of these spans, and all spans."""
    found = find_private_data(docs)
    certain = F.filter("private", lambda s: s["kind"].isin(*CERTAIN))
    return found.select("doc_id", *[_count("private", k) for k in CERTAIN],
                        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
