"""DuckDB SQL fragments used by the reference SQL that sits beside each report.

Each report module keeps a plain-SQL statement of what the report returns
(``*_SQL`` constants).  The statements run on DuckDB over the same Parquet
tables, registered as views under their table names, and the tests compare
them with the Spark results.  These helpers spell the shared parsing rules
once so that every statement parses text the same way the Spark code does.
"""

from __future__ import annotations

from remotewell.functions import (ASCII_SPACE, LEADING_NUMBER_PATTERN, MISSING_TOKENS,
                                  NUMBER_PATTERN, UNICODE_SPACE)


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def to_number(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^{ASCII_SPACE}+|{ASCII_SPACE}+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({c}, '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END)")


def whole_int(d: str) -> str:
    return f"(CASE WHEN round({d}) = {d} THEN TRY_CAST({d} AS INTEGER) END)"


def to_int(c: str) -> str:
    return whole_int(to_number(c))


def yes_no_flag(c: str) -> str:
    s = f"lower(regexp_replace({c}, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g'))"
    return f"(CASE {s} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)"


def leading_number(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '{LEADING_NUMBER_PATTERN}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{LEADING_NUMBER_PATTERN}', 1) AS DOUBLE) END)")


def round_even(x: str, digits: int = 2) -> str:
    scale = 10 ** digits
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def missing_tokens() -> str:
    return "(" + ", ".join(quote(t) for t in MISSING_TOKENS) + ")"


def tokens_to_null(c: str) -> str:
    return f"(CASE WHEN {c} IN {missing_tokens()} THEN NULL ELSE {c} END)"


def wellness(b: str = "balance_rating", i: str = "isolation_rating", s: str = "support_rating") -> str:
    return f"(({b} / 5.0) + (1 - {i} / 5.0) + ({s} / 5.0)) / 3.0"
