"""Text expressions: cleaning raw names, folding accents and building field slugs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control and format characters (for example the zero-width space) are never printable.
NON_PRINTABLE = r"[\p{Cc}\p{Cf}]"
# White space in the Unicode sense: ASCII blanks plus separators such as no-break space.
WHITE = r"[\s\p{Z}]"
WHITE_CHARACTERS = " \t\n\x0b\f\r\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _fold_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0 to U+024F) and their base letter, by Unicode decomposition."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()

# Letters that fold to two letters rather than one.
_LIGATURES = {"ß": "ss", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe"}


def fold_accents(c: Column) -> Column:
    """Replace accented Latin letters, typed as one character or with combining marks, by
    their base letter ('São' -> 'Sao')."""
    out = F.regexp_replace(F.translate(c, _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")
    for k, v in _LIGATURES.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def remove_non_printable(c: Column) -> Column:
    return F.regexp_replace(c, NON_PRINTABLE, "")


def strip_white(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (by itself, Spark's trim only removes ' ')."""
    return F.btrim(c, F.lit(WHITE_CHARACTERS))


def clean_text(c: Column) -> Column:
    """Default dimension cleaner: drop non-printable characters, then trim. Case and accents stay."""
    return strip_white(remove_non_printable(c))


def fold_name(c: Column) -> Column:
    """Matching key for a place name: cleaned, inner white space collapsed, accents folded, lower case."""
    collapsed = F.regexp_replace(clean_text(c), rf"{WHITE}+", " ")
    return F.lower(fold_accents(collapsed))


def slug(c: Column, prefix: str = "*field_") -> Column:
    """Field id from a raw label: folded, lower-cased, leading prefix removed, other runs to '_'."""
    lowered = F.lower(fold_accents(c))
    if prefix:
        lowered = F.regexp_replace(lowered, "^" + _regex_escape(prefix.lower()), "")
    underscored = F.regexp_replace(lowered, "[^a-z0-9]+", "_")
    return F.regexp_replace(underscored, "^_+|_+$", "")


# Characters that mark missing cells and the ends of cells in a packed text, and how cells spell them.
_MISSING, _CLOSED = "\u0001", "\u0002"
_SPELLED = {"\u0003": "\u0003d", "\u0002": "\u0003c", "\u0001": "\u0003b", "\u0000": "\u0003a"}


def pack_cells(columns: list[str]) -> Column:
    """All cells of a row in one text. Such texts sort as the rows do cell by cell, missing cells first."""
    cells = F.array(*columns)

    def spell(cell: Column) -> Column:
        for k, v in _SPELLED.items():
            cell = F.replace(cell, F.lit(k), F.lit(v))
        return cell

    rare = F.array_join(cells, "").rlike(r"[\x00-\x03]")
    return F.array_join(F.array_append(F.when(rare, F.transform(cells, spell)).otherwise(cells), F.lit("")), _CLOSED, _MISSING)


def unpack_cells(packed: Column) -> Column:
    """The cells of a packed text as an array, with an empty one at the end."""
    cells = F.transform(F.split(packed, _CLOSED), lambda cell: F.when(cell != _MISSING, cell))

    def read(cell: Column) -> Column:
        for k, v in reversed(_SPELLED.items()):
            cell = F.replace(cell, F.lit(v), F.lit(k))
        return cell

    return F.when(F.contains(packed, F.lit("\u0003")), F.transform(cells, read)).otherwise(cells)


def blank_to_null(c: Column) -> Column:
    """Raw cells use '' (or white space) for missing; make that null."""
    t = strip_white(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)
