"""Column expressions for reading numbers out of raw text.

A valid number is, after trimming ASCII spaces, tabs and carriage returns, one plain
ASCII decimal literal whose correctly rounded double is finite. Everything else on a
non-blank line is either ``non_finite`` (the literal rounds to an infinity) or
``malformed``. All of this runs inside the JVM (regex match plus cast), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of a line before it is judged: space, tab, CR.
TRIM_CHARS = " \t\r"

# One decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. ASCII only, no hex, no suffixes, no special words.
NUMBER_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a line of decimal literals may contain. Over this alphabet Java's decimal
# parser (behind Spark's string-to-double cast) accepts exactly NUMBER_LITERAL: no hex,
# no suffixes, no special words can be spelled with it.
LITERAL_ALPHABET = r"^[0-9eE+\-. \t\r]*$"
SEPARATOR = r"[ \t\r]+"

REASON_MALFORMED = "malformed"
REASON_NON_FINITE = "non_finite"


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing spaces, tabs and CRs."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_blank(text: Column) -> Column:
    """True when nothing but spaces, tabs and CRs is on the line.

    Trimming the left end stops at the first other character; the right end would cost a walk over the whole line.
    """
    return F.ltrim(text, F.lit(TRIM_CHARS)) == ""


def is_literal(token: Column) -> Column:
    """True when an already trimmed token has the shape of a decimal literal."""
    return token.rlike(NUMBER_LITERAL)


def unsigned_zero(x: Column) -> Column:
    """Map -0.0 to 0.0 so that both zeros are one value."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def parse_number(text: Column) -> Column:
    """The finite double written on the line, or null when the line is not one valid number."""
    t = trimmed(text)
    parsed = F.when(is_literal(t), t.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(float("inf")), unsigned_zero(parsed))


def invalid_reason(text: Column) -> Column:
    """Why a non-blank line is not a valid number, or null when it is one (or blank)."""
    t = trimmed(text)
    parsed = t.try_cast("double")
    return (
        F.when(F.length(t) == 0, F.lit(None).cast("string"))
        .when(~is_literal(t), F.lit(REASON_MALFORMED))
        .when(F.abs(parsed) == F.lit(float("inf")), F.lit(REASON_NON_FINITE))
        .when(parsed.isNull(), F.lit(REASON_MALFORMED))
    )


def require_finite(x: Column, what: str) -> Column:
    """``x`` unchanged, failing the job on NaN or an infinity (nulls pass)."""
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit(f"non-finite value in {what}"))).otherwise(x)


def split_tokens(text: Column) -> Column:
    """The tokens of a non-blank line, as ``array<string>`` (split on runs of whitespace).

    Lines whose tokens are separated by single spaces (the common case) use the fast
    single-character split; only the others pay for the regular-expression split.
    """
    simple = (
        ~text.contains("\t") & ~text.contains("\r") & ~text.contains("  ")
        & ~text.startswith(" ") & ~text.endswith(" ")
    )
    return F.when(simple, F.split(text, " ")).otherwise(F.split(trimmed(text), SEPARATOR))


def with_line_vectors(df: DataFrame, text: str = "text", out: str = "vec", strict: bool = False,
                      count: str | None = None) -> DataFrame:
    """Adds ``out``: the row vector written on each line, or null unless every token is a
    valid finite number (``strict=True`` fails the job instead). ``count`` adds the token count.

    One linear character-class match, a split and an element-wise ``try_cast`` (a token
    that is not a literal becomes null); ``arrays_overlap`` with [inf, -inf] is false only
    when no element is null or infinite. The tokens and the cast are computed in their own
    projection and referenced by name, so each line is split and cast once.
    """
    t = F.col(text)
    staged = (
        df.withColumn("_tok", split_tokens(t))
        .withColumn("_raw", F.col("_tok").try_cast("array<double>"))
        .withColumn("_alpha", t.rlike(LITERAL_ALPHABET) & ~is_blank(t))
    )
    ok = F.col("_alpha") & F.arrays_overlap(
        F.col("_raw"), F.array(F.lit(float("inf")), F.lit(float("-inf")))
    ).eqNullSafe(F.lit(False))
    if strict:
        vec = F.when(ok, F.col("_raw")).otherwise(F.raise_error(F.concat(F.lit("invalid token in line: "), t)))
    else:
        vec = F.when(ok, F.col("_raw"))
    if count:
        staged = staged.withColumn(count, F.size("_tok"))
    return staged.withColumn(out, vec).drop("_tok", "_raw", "_alpha")


def line_is_vector(text: Column) -> Column:
    """True when every token of a non-blank line is a valid finite number (used where only
    the verdict is needed; the cast is referenced once)."""
    raw = split_tokens(text).try_cast("array<double>")
    clean = F.arrays_overlap(raw, F.array(F.lit(float("inf")), F.lit(float("-inf")))).eqNullSafe(F.lit(False))
    return text.rlike(LITERAL_ALPHABET) & ~is_blank(text) & clean
