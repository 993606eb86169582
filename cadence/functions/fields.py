"""Splitting delimited play lines into positional fields and joining them back."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Names of the six positional fields of a play line, in order.
LINE_FIELDS = ["user_id", "time_text", "artist_id", "artist_name", "track_id", "track_name"]


_REGEX_META = set(".$|()[{^?*+\\")


def literal_pattern(separator: str) -> str:
    """A Java regex that matches ``separator`` literally.

    A single character that is not a regex metacharacter (TAB, say) is passed as it is,
    which lets Java split it without the regex engine.
    """
    if not separator:
        raise ValueError("the column separator cannot be empty")
    if len(separator) == 1 and separator not in _REGEX_META:
        return separator
    return "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(line: Column, separator: str = "\t", n_columns: int = 6) -> list[Column]:
    """The first six fields of a line split into at most ``n_columns`` parts.

    Text after the last allowed separator stays in the last part, so with six columns
    surplus fields remain inside the sixth. Missing trailing fields become empty
    strings; nothing is trimmed or unquoted.
    """
    parts = F.split(line, literal_pattern(separator), n_columns)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(6)]


def time_field(line: Column, separator: str = "\t") -> Column:
    """The second field of a line (text after the first separator, up to the next);
    null when the line has no separator."""
    before_second = F.substring_index(line, separator, 2)
    return F.when(line.contains(separator), F.substring_index(before_second, separator, -1))


def join_fields(columns: list[Column], separator: str = "\t") -> Column:
    """Join fields with the separator, writing nulls as empty strings, escaping nothing."""
    if not separator:
        raise ValueError("the column separator cannot be empty")
    return F.concat_ws(separator, *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])
