"""Text cleaning: names, phones, addresses and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split point after every character that is neither a letter nor a digit.
_WORD_START = r"(?<=[^\p{L}\p{N}])"


def capitalize_words(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-alphanumeric
    character, lower-case all other letters: 'jean-LUC' -> 'Jean-Luc',
    "l'estran" -> "L'Estran".  Padding is kept."""
    pieces = F.split(c, _WORD_START, -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


# Leading digits of French landline numbers (geographic 01-05, special 08, VoIP 09).
LANDLINE_PREFIXES = ("01", "02", "03", "04", "05", "08", "09")


def normalize_phone(raw: Column, prefix: str = "+33") -> Column:
    """International form of a French phone number.

    Empty gives NULL; a number already starting with '+' only loses its spaces;
    otherwise the national number without spaces loses its leading digit
    (characters 2 to 11 are kept), stray '/' are trimmed and the prefix added.
    """
    no_spaces = F.replace(raw, F.lit(" "), F.lit(""))
    national = F.btrim(F.substring(no_spaces, 2, 10), F.lit("/"))
    return (F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
            .when(raw.startswith("+"), no_spaces)
            .otherwise(F.concat(F.lit(prefix), national)))


def is_landline(raw: Column) -> Column:
    cond = None
    for p in LANDLINE_PREFIXES:
        t = raw.startswith(p)
        cond = t if cond is None else (cond | t)
    return F.coalesce(cond, F.lit(False))


def last_chars(c: Column, n: int) -> Column:
    """The last n characters (the whole text when shorter)."""
    return F.substring(c, -n, n)


def comma_part(c: Column, index: int) -> Column:
    """Trimmed 0-based comma-separated part, NULL when absent."""
    return F.trim(F.get(F.split(c, ",", -1), index))


def text_before(c: Column, delimiter: str) -> Column:
    """Text before the first delimiter, or the whole text when it has none."""
    return F.substring_index(c, delimiter, 1)
