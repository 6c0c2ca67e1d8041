"""ABI decoding of event logs as Spark SQL expressions.

A log's ``data`` is ``0x`` followed by 32-byte words in hex. Every helper here
returns the text of a built-in SQL expression (``substr``, ``conv``, decimal
arithmetic, ``unhex``) over a column named ``_h`` (the lower-case hex body)
and ``_nb`` (its length in bytes). Expressions are handed to Spark as text, so
building a decoder is a few calls however many fields it has, and decoding
stays inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.specs import MAX_DECIMAL38

WORD_HEX = 64
# 10^38 - 1 as 64 lower-case hex digits: a word above it does not fit DECIMAL(38,0).
MAX_DECIMAL38_WORD = format(MAX_DECIMAL38, "064x")
_TWO_POW_64 = str(2**64)

HEX_BODY_SQL = "lower(substr(data, 3))"
BYTE_LENGTH_SQL = "CAST(floor(length(_h) / 2) AS BIGINT)"
DATA_IS_HEX_SQL = "data RLIKE '^0[xX][0-9a-fA-F]*\\\\z'"


def hex_body(data: Column) -> Column:
    """Lower-case hex digits of a ``0x`` string after the prefix."""
    return F.lower(data.substr(F.lit(3), F.greatest(F.length(data) - 2, F.lit(0))))


def word_sql(index: int) -> str:
    """Head word ``index`` (0-based) of the data, as 64 hex digits."""
    return f"substr(_h, {64 * index + 1}, 64)"


def word_at_sql(byte_offset: str) -> str:
    """The word starting at a byte offset given as an expression."""
    return f"substr(_h, CAST(({byte_offset}) * 2 + 1 AS INT), 64)"


def topic_sql(index: int) -> str:
    """Topic ``index`` as 64 lower-case hex digits (without ``0x``)."""
    return f"substr(lower(get(topics, {index})), 3, 64)"


def topic_is_word_sql(index: int) -> str:
    return f"coalesce(get(topics, {index}) RLIKE '^0[xX][0-9a-fA-F]{{64}}\\\\z', false)"


def address_sql(w: str) -> str:
    """An address is the last 20 bytes of its word."""
    return f"concat('0x', substr({w}, 25, 40))"


def bytes32_sql(w: str) -> str:
    return f"concat('0x', {w})"


def uint_fits_sql(w: str) -> str:
    """Whether an unsigned word is at most 10^38 - 1 (text order equals number order)."""
    return f"({w} <= '{MAX_DECIMAL38_WORD}')"


def uint_sql(w: str) -> str:
    """Exact value of an unsigned word as DECIMAL(38,0), null above 10^38 - 1.

    ``conv`` reads 64 bits at a time, so the low 128 bits are combined as
    ``hi * 2^64 + lo`` in decimals after the range check on the text.
    """
    hi = f"CAST(conv(substr({w}, 33, 16), 16, 10) AS DECIMAL(20,0))"
    lo = f"CAST(conv(substr({w}, 49, 16), 16, 10) AS DECIMAL(20,0))"
    return (f"CASE WHEN {uint_fits_sql(w)} THEN "
            f"CAST({hi} * CAST('{_TWO_POW_64}' AS DECIMAL(20,0)) + {lo} AS DECIMAL(38,0)) END")


def small_uint_sql(w: str) -> str:
    """Value of a word as BIGINT, null when it does not fit in 63 bits."""
    return (f"CASE WHEN substr({w}, 1, 48) = '{'0' * 48}' "
            f"THEN try_cast(conv(substr({w}, 49, 16), 16, 10) AS BIGINT) END")


def utf8_sql(hex_digits: str) -> str:
    """UTF-8 text of hex bytes, null when the bytes are not valid UTF-8."""
    return f"try_validate_utf8(CAST(unhex({hex_digits}) AS STRING))"
