"""The line formats as RE2 patterns for DuckDB, used by the reference SQL.

DuckDB's regular expressions are RE2, whose ``\\s`` and ``.`` differ slightly from
Java's; :func:`re2` rewrites a format with explicit classes so both engines accept
exactly the same lines.
"""

from __future__ import annotations

# Java's \s is [ \t\n\x0B\f\r]; its '.' excludes \n, \r, U+0085, U+2028, U+2029.
_JAVA_SPACE = r"[ \t\n\x0B\f\r]"
_JAVA_NON_SPACE = r"[^ \t\n\x0B\f\r]"
_JAVA_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"


def re2(java_pattern: str) -> str:
    """The same line format as an RE2 pattern."""
    return (java_pattern.replace("(.+)", f"({_JAVA_ANY}+)")
            .replace(r"\S", _JAVA_NON_SPACE).replace(r"\s", _JAVA_SPACE))


def sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


