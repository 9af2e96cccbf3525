"""Artist credits: turning a track's ``artists`` text into credit names.

The catalogue stores credits as a list literal such as ``['A', 'B']``.  The
classic reports do not parse that literal: they split the text at a separator
and delete bracket and quote characters from each piece.  That keeps every
quirk of the format (a name holding ``', '`` becomes two credits, ``[]``
becomes one empty name) and those quirks are part of the reports' results.
``parsed_credit_names`` offers the faithful reading of the literal instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from every split piece of an artists text.
STRIPPED_CHARS = "[]'\"?"

# Separator between credits in the list literal, and the bare comma that the
# "recent" ranking splits on.
LIST_SEPARATOR = ", "
BARE_COMMA = ","


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_names(artists: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Array of cleaned, untrimmed credit names; null when artists is null.

    Splits at every occurrence of ``sep`` (keeping empty pieces) and deletes
    the characters in ``STRIPPED_CHARS`` from each piece.
    """
    pieces = F.split(_col(artists), re.escape(sep), -1)
    return F.transform(pieces, lambda p: F.translate(p, STRIPPED_CHARS, ""))


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (control chars and space)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


# One quoted item of a list literal: single or double quotes, a backslash
# escaping the next character.  Possessive groups never step back, so a list of
# any length is read without deep recursion.
_QUOTED_ITEM = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_LIST_LITERAL = r"^\[(?:" + _QUOTED_ITEM + r"(?:, " + _QUOTED_ITEM + r")*+)?\]\z"


def parsed_credit_names(artists: Column | str) -> Column:
    """Credit names read from the list literal, quotes and escapes resolved.

    Names keep commas, apostrophes, question marks, spaces and case.  Text that
    is not a well-formed list literal gives an empty array, as does ``[]``.
    """
    a = _col(artists)
    items = F.regexp_extract_all(a, F.lit(_QUOTED_ITEM), 0)
    names = F.transform(
        items,
        lambda t: F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), r"\\(.)", "$1"),
    )
    return F.when(a.rlike(_LIST_LITERAL), names).otherwise(F.array().cast("array<string>"))
