"""Text cleaning rules for offer fields, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII tab, LF, VT, FF, CR
# and space, NEL, no-break space, ogham space, the U+2000 block spaces, line
# and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
UNICODE_SPACES = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                  "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                  "\u2028\u2029\u202f\u205f\u3000")

# The information separators U+001C..U+001F, which Python's str.split and
# str.strip also treat as white space.
SEPARATORS = "\u001c\u001d\u001e\u001f"

# Runs of white space as normalised in scraped fields.
WS_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space (including tab and no-break space) at both ends."""
    return F.btrim(c, F.lit(UNICODE_SPACES))


def trim_py(c: Column) -> Column:
    """Trim as Python's ``str.strip()`` does (white space plus U+001C..U+001F)."""
    return F.btrim(c, F.lit(UNICODE_SPACES + SEPARATORS))


def normalize_ws(c: Column, null_as_empty: bool = True) -> Column:
    """Collapse every run of white space to one space and trim.

    NULL gives ``''`` (set ``null_as_empty=False`` to keep NULL).
    """
    out = F.trim(F.regexp_replace(c, WS_RUN, " "))
    return F.coalesce(out, F.lit("")) if null_as_empty else out


def strip_tags(c: Column) -> Column:
    """Replace each ``<...>`` with a space, then collapse white space.

    Entities stay encoded and script text stays as text; an unclosed tag
    with no ``>`` is left alone.
    """
    return normalize_ws(F.regexp_replace(c, r"<[^>]+>", " "))


# Polish legal-form suffix: white space, "sp." or "spółka" in any case,
# white space, and everything after it.
LEGAL_FORM = r"(?ius)[ \t\n\r\f]+(?:sp\.|spółka)[ \t\n\r\f]+.*\z"


def clean_company(c: Column) -> Column:
    """Cut a Polish legal form and all that follows it, then trim."""
    return trim_ws(F.regexp_replace(c, LEGAL_FORM, ""))


def clean_text(c: Column, trim: bool = True, lower: bool = False, default: str | None = None) -> Column:
    """Per-column silver cleaning: optional trim, lower-case and NULL default.

    A default replaces NULL only, never ``''``.
    """
    out = c
    if trim:
        out = trim_ws(out)
    if lower:
        out = F.lower(out)
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return out


# Seniority vocabulary: label -> the free-text values mapped to it.
SENIORITY_LEVELS = {
    "junior": ["intern", "internship", "trainee", "praktykant", "stażysta", "junior", "jr"],
    "mid": ["regular", "mid", "middle", "mid-level"],
    "senior": ["senior", "sr"],
    "lead": ["lead", "tech lead", "principal", "staff"],
    "c_level": ["c_level", "c-level", "cto", "ceo", "vp", "head"],
}


def normalize_seniority(c: Column, levels: dict | None = None) -> Column:
    """Map a free-text label, trimmed and lower-cased, to one of six levels.

    Only an exact match counts; anything else, ``''`` and NULL give ``other``.
    """
    v = F.lower(trim_ws(c))
    out = None
    for label, values in (levels or SENIORITY_LEVELS).items():
        cond = v.isin(values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("other"))


def split_levels(raw_text: Column, raw_items: Column) -> Column:
    """Level names as a lower-case list.

    ``raw_text`` is the level when it is a string, ``raw_items`` the string
    elements when it is a list (NULL otherwise).  A string is split on
    ``/``; every part is trimmed, and empty parts stay.
    """
    from_text = F.transform(F.split(F.lower(raw_text), "/"), trim_py)
    from_list = F.transform(raw_items, lambda e: trim_py(F.lower(e)))
    return F.coalesce(from_text, from_list)


def dedupe_tags(items: Column, max_len: int = 39) -> Column:
    """Normalise white space in each tag, keep 1..max_len characters, first wins."""
    cleaned = F.transform(items, lambda e: normalize_ws(e))
    kept = F.filter(cleaned, lambda e: (F.length(e) >= 1) & (F.length(e) <= max_len))
    return F.array_distinct(kept)


def normalize_tech_stack(as_text: Column, as_items: Column) -> Column:
    """A tech stack from a list or from free text.

    List: each item trimmed, blanks dropped.  Text: commas become spaces and
    the text is split on white space.  Otherwise ``[]``.  Order and
    duplicates are kept.
    """
    from_items = F.filter(F.transform(as_items, trim_py), lambda e: e != F.lit(""))
    words = F.split(F.regexp_replace(as_text, ",", " "), WS_RUN)
    from_text = F.filter(words, lambda e: e != F.lit(""))
    return F.coalesce(from_items, from_text, F.array().cast("array<string>"))


# Work-mode keywords, tried in this order; the first rule that matches wins.
WORK_MODE_RULES = [
    ("remote", ["zdaln", "remote"]),
    ("hybrid", ["hybrid", "hybryd"]),
    ("office", ["on-site", "biuro", "office", "stacjonar"]),
]


def detect_work_mode(explicit: Column | None, *texts: Column) -> Column:
    """An explicit mode other than ``unspecified`` wins; else keywords decide."""
    blob = F.lower(F.concat_ws(" ", *[F.coalesce(t, F.lit("")) for t in texts]))
    out = None
    for mode, words in WORK_MODE_RULES:
        cond = None
        for w in words:
            hit = F.instr(blob, w) > 0
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(mode)) if out is None else out.when(cond, F.lit(mode))
    guessed = out.otherwise(F.lit("unspecified"))
    if explicit is None:
        return guessed
    return F.when(explicit.isNotNull() & (explicit != F.lit("")) & (explicit != F.lit("unspecified")),
                  explicit).otherwise(guessed)


def join_parts(sep: str, *parts: Column, skip_empty: bool = True) -> Column:
    """Join the present parts with ``sep``; NULL when none is left.

    Absent (NULL) parts are always skipped; ``''`` parts too unless
    ``skip_empty`` is false.
    """
    if skip_empty:
        kept = F.filter(F.array(*parts), lambda e: e.isNotNull() & (e != F.lit("")))
    else:
        kept = F.filter(F.array(*parts), lambda e: e.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def first_nonempty(*cols: Column, default: str | None = None) -> Column:
    """The first value that is neither NULL nor ``''``, else ``default``."""
    picked = F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
    return F.coalesce(picked, F.lit(default)) if default is not None else picked
