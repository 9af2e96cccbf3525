"""Personal data in text, also where it is disguised, with exact source offsets.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found in
the text as it stands.  Disguised ones are found in a normalised copy: a
transducer rewrites look-alike characters, spelled-out digits and "at" or "dot"
in place of the signs, and keeps for each rewritten stretch where it came from,
so a find in the copy maps back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

# Spelled-out digits and signs in English, German, French and Spanish.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5",
    "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіѕјАВЕКМНОРСТХαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxisjABEKMHOPCTXaovpABEZHIKMNOPTYX"))
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"

_WORD = "|".join(sorted(SPELLED, key=len, reverse=True))
_DISGUISE = re.compile(
    rf"(?P<digits>(?:\bplus[ ]+)?\b(?:{_WORD})\b(?:[ -]+(?:{_WORD})\b){{2,}})"
    r"|(?P<at>(?:(?<! )[ ]++)?[\[({][ ]*at[ ]*[\])}][ ]*|(?<=[A-Za-z0-9])[ ]+at[ ]+(?!(?:the|an?|this|that)[ ])(?=[A-Za-z0-9-]+[ ]+dot[ ]+[A-Za-z]))"
    r"|(?P<dot>(?:(?<! )[ ]++)?[\[({][ ]*dot[ ]*[\])}][ ]*|(?<=[A-Za-z0-9])[ ]+dot[ ]+(?=[A-Za-z0-9]))"
    rf"|(?P<sign>[\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9{''.join(LOOKALIKES)}{INVISIBLE}])", re.IGNORECASE)
# What every disguise needs at least; most texts hold none of it.
_HINT = re.compile(
    rf"[\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9{''.join(LOOKALIKES)}{INVISIBLE}]|[\[({{][ ]*[aAdD][oOtT]|[ ][dD][oO][tT][ ]"
    rf"|(?i:\b(?:{_WORD})[ -]+(?:{_WORD})[ -]+(?:{_WORD})\b)")


def _luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, read outwards from each ``@``: linear in the text's length."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL_CHARACTERS:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((begin, free))
        at = text.find("@", free)
    return found


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all undisguised personal data, by start and kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _plain_form(m: re.Match) -> str:
    if m["digits"]:
        words = re.split("[ -]+", m["digits"].lower())
        return "+" * (words[0] == "plus") + "".join(SPELLED.get(w, "") for w in words)
    if m["at"] or m["dot"]:
        return "@" if m["at"] else "."
    c = m["sign"]
    return "" if c in INVISIBLE else LOOKALIKES.get(c) or unicodedata.normalize("NFKC", str(unicodedata.digit(c, c)))


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Personal data that shows only after normalising, clear of the ``plain`` spans."""
    if not _HINT.search(text):
        return []
    pieces, copy_at, source_at, rewritten = [], [], [], []
    made = done = 0
    for m in _DISGUISE.finditer(text):
        for piece, at, new in ((text[done:m.start()], done, False), (_plain_form(m), m.start(), True)):
            pieces.append(piece)
            copy_at.append(made)
            source_at.append(at)
            rewritten.append(new)
            made += len(piece)
        done = m.end()
    pieces.append(text[done:])
    copy_at.append(made)
    source_at.append(done)
    rewritten.append(False)
    ends = source_at[1:] + [len(text)]

    found, k = [], 0
    for kind, a, b in find_plain("".join(pieces)):
        i, j = bisect_right(copy_at, a) - 1, bisect_right(copy_at, b - 1) - 1
        if not any(rewritten[i:j + 1]):
            continue
        start = source_at[i] if rewritten[i] else source_at[i] + a - copy_at[i]
        end = ends[j] if rewritten[j] else source_at[j] + b - copy_at[j]
        while k < len(plain) and plain[k][2] <= start:
            k += 1
        if not any(p[1] < end and p[2] > start for p in plain[k:k + len(KINDS)]):
            found.append((kind, start, end))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def _find(column: pa.Array) -> pa.Array:
    out = []
    for text in column:
        text = text.as_py() or ""
        plain = find_plain(text)
        spans = [{"kind": k, "start": a, "end": b, "disguised": False} for k, a, b in plain]
        more = find_disguised(text, plain)
        if more:
            spans += [{"kind": k, "start": a, "end": b, "disguised": True} for k, a, b in more]
            spans.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
        out.append(spans)
    return pa.array(out, _SPANS)


def personal_spans(text: Column) -> Column:
    """All personal data of a text, by start and then kind; null has none.

    Offsets are code points, the end exclusive.
    """
    return F.arrow_udf(_find, "array<struct<kind: string, start: long, end: long, disguised: boolean>>")(text)


def _redact(column: pa.Array) -> pa.Array:
    out = []
    for text in column:
        text = text.as_py()
        plain = find_plain(text or "")
        spans = sorted(plain + find_disguised(text or "", plain), key=lambda s: (s[1], KINDS.index(s[0])))
        if spans:
            parts, done = [], 0
            for kind, start, end in spans:
                if start >= done:
                    parts += [text[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            text = "".join(parts) + text[done:]
        out.append(text)
    return pa.array(out, pa.string())


def redacted(text: Column) -> Column:
    """The text with each find replaced by its kind in capitals, as in ``[EMAIL]``.

    Overlapping finds are replaced together, under the kind that starts first.
    """
    return F.arrow_udf(_redact, "string")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document of ``docs`` (doc_id, text): doc_id and spans.

    One row per row of ``docs``, also where it repeats another, nothing is found or
    the text is null or empty.
    Other columns are ignored.
    """
    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as one string: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
