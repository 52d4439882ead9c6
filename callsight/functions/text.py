"""Text helpers: number parsing, company display names and phrase matching.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPANY_URI_PREFIX = "http://kg.example.net/company/"

# A signed decimal number with optional fraction and exponent, e.g. "-1.5", ".5", "4.21e1".
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Score text -> double; null for null, empty, 'n/a', 'NaN', 'inf', '1.5d' and other text.

    Leading and trailing spaces are removed first. Spark's own cast would accept
    'NaN', 'Infinity' and a trailing 'd'/'f', so the text is checked against a plain
    decimal pattern before the cast, and an overflow to infinity also becomes null.
    """
    t = F.trim(col_of(text))
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def company_name(uri: Column | str) -> Column:
    """Display name of a company uri: the path segment after the first segment 'company',
    split on '_', each non-empty piece with its first character upper-cased, the rest
    unchanged, each followed by one space ('a_b' -> 'A B '). Null without a 'company' segment.
    """
    parts = F.split(col_of(uri), "/")
    pos = F.array_position(parts, "company")
    segment = F.when(pos > 0, F.try_element_at(parts, (pos + 1).cast("int")))
    pieces = F.filter(F.split(segment, "_"), lambda p: F.length(p) > 0)
    words = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30), F.lit(" "))
    )
    return F.array_join(words, "")


def uri_tail(uri: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(uri), "/", -1)


def title_name(uri: Column | str) -> Column:
    """Uri tail with '_' as space, then every letter that starts the text or follows a
    non-letter upper-cased and every other letter lower-cased ("o'neil health-care 3m"
    -> "O'Neil Health-Care 3M"). Spark's initcap splits on spaces only, so the text is cut
    into letter runs and non-letter runs and each letter run is capitalised.
    """
    spaced = F.regexp_replace(uri_tail(uri), "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def cap_name(uri: Column | str) -> Column:
    """Uri tail with '_' as space, first character upper-cased, all others lower-cased."""
    spaced = F.regexp_replace(uri_tail(uri), "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))


def contains_any_ignore_case(text: Column | str, phrases: Iterable[str]) -> Column:
    """True when the text contains any phrase as a substring, ignoring case; null for null text.

    Phrases are matched literally (no wildcards); no space or accent normalisation.
    """
    lowered = F.lower(col_of(text))
    hits = [F.contains(lowered, F.lit(p.lower())) for p in phrases]
    if not hits:
        return F.when(col_of(text).isNotNull(), F.lit(False))
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def ilike_prefix(text: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix match where '%' and '_' in the prefix, and nothing else, act as wildcards."""
    return col_of(text).ilike(like_pattern(prefix) + "%")


def ilike_contains(text: Column | str, word: str) -> Column:
    """Case-insensitive substring match where '%' and '_' in the word, and nothing else, act as wildcards."""
    return col_of(text).ilike("%" + like_pattern(word) + "%")


def like_pattern(typed: str) -> str:
    """Typed text as a LIKE pattern: '%' and '_' are wildcards, a backslash stands for itself."""
    return typed.replace("\\", "\\\\")
