"""Credentials in texts, with loose parts linked to the parts that complete them.

Some secrets name themselves: assignments to words like ``password``, access
identifiers, long hexadecimal keys. Others are bare random-looking strings that
prove nothing alone. Such weak candidates are reported only when an access
identifier, an account name or an endpoint stands within ``scope`` characters in
the same text: an interval join of weak parts with complementary parts.

Everything is Spark expressions and joins, no Python process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.spans import listed, matches
from vaultline.session import ensure_checkpoint_dir

#: The words match in either case, the rest as written.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds that count alone, in the order in which ties at one start are listed.
CERTAIN = ("assign", "access", "hex")
#: A whole run of at least 32 base64 characters that mixes cases and digits, with its padding.
#: An equals sign before or inside ends a name, so it parts runs.
WEAK = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
        r"[A-Za-z0-9+/_-]{32,}+(?:={1,2}+(?![A-Za-z0-9+/_=-]))?")
ACCOUNT = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@_.-]{3,64}"""
ENDPOINT = r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[A-Za-z0-9.-]{4,253}"
SCOPE = 200


def _tagged(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def certain_spans(text: Column) -> Column:
    """Spans (start, rank, end, kind) of the kinds that count alone, unsorted."""
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 6)
    return F.concat(_tagged(assigned, "assign", 0), _tagged(matches(text, ACCESS, "AKIA"), "access", 1),
                    _tagged(matches(text, HEX), "hex", 2))


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts that a complementary part is near: (row, start, end).

    ``parts`` has row, weak, start, end. Texts are cut into cells of ``scope``
    characters; a cell holds a bounded number of parts, so the join stays linear.
    A weak part of any length lies in the cells of its start and its end, since
    what completes it is near one of them, and may come out for each.
    """
    cells = F.array_distinct(F.array(*[(F.col(x) / scope).cast("int") for x in ("start", "end")]))
    weak = parts.where("weak").select("row", "start", "end", F.explode(cells).alias("cell"))
    other = parts.where("NOT weak").select(
        F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"),
        F.explode(F.sequence(((F.col("start") - scope) / scope).cast("int"),
                             ((F.col("end") + scope) / scope).cast("int"))).alias("c"))
    near = (F.col("s") <= F.col("end") + scope) & (F.col("e") + scope >= F.col("start"))
    apart = (F.col("s") >= F.col("end")) | (F.col("e") <= F.col("start"))
    return weak.join(other, (F.col("row") == F.col("r")) & (F.col("cell") == F.col("c")) & near & apart,
                     "left_semi").select("row", "start", "end")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Each row's id and its ``secrets``: spans (start, rank, end, kind) sorted by start, then kind.

    A null text has none. Repeated rows and null ids each keep their own row.
    Weak parts that a certain span covers are not reported again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    parts = F.when(
        text.rlike(WEAK), F.concat(_tagged(matches(text, WEAK), "linked", 3), _tagged(
            F.concat(matches(text, ACCESS, "AKIA"), matches(text, ACCOUNT), matches(text, ENDPOINT, "://")), "", 4)))
    # the files of the checkpoint fix the row numbers, and spare the join a second pass over the texts
    rows = docs.select(F.col(id_col), certain_spans(text).alias("certain"), parts.alias("parts"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    pieces = rows.where(F.exists("parts", lambda p: p["rank"] == 3) & F.exists("parts", lambda p: p["rank"] == 4)
                        ).select("row", "certain", F.explode("parts").alias("p"))
    known = F.exists("certain", lambda c: (c["start"] < F.col("p.end")) & (c["end"] > F.col("p.start")))
    pieces = pieces.where((F.col("p.rank") == 4) | ~known).select(
        "row", (F.col("p.rank") == 3).alias("weak"), "p.start", "p.end")
    linked = linked_parts(pieces, scope).groupBy("row").agg(F.collect_set(F.struct(
        "start", F.lit(3).alias("rank"), "end", F.lit("linked").alias("kind"))).alias("linked"))
    found = F.when(F.col("linked").isNull(), F.col("certain")).otherwise(F.concat("certain", "linked"))
    return rows.join(linked, "row", "left").select(id_col, F.array_sort(found).alias("secrets"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each certain kind, a digest of these spans, and all spans."""
    certain = F.filter("secrets", lambda s: s["kind"] != "linked")
    return find_secrets(docs).select("doc_id", *[_count(k) for k in CERTAIN],
                                     F.sha2(listed(certain), 256).alias("base_sha256"),
                                     listed(F.col("secrets")).alias("spans"))
