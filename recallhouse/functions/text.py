"""Split and clean note text. Every regex runs in time linear in the input length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\x1f"
MAX_NGRAM_LENGTH = 3

# Explicit Unicode character classes, because Java's \w and \s match ASCII only.
_WORD = r"\p{L}\p{N}_"
_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
_SYMBOL = f"[^{_WORD}{_SPACE}-]"

# Delimiters of media links, parenthetical remarks and markup, in removal order.
_BRACKET_PAIRS = ("[]", "()", "<>")


def split_fields(text: Column | str, limit: int = -1) -> Column:
    """Split a note into fields, keeping empty and trailing ones.

    With a positive ``limit``, the last element holds the unsplit remainder.
    """
    return F.split(text, FIELD_SEPARATOR, limit)


def _strip_spans(
    text: Column | str, opener: str, closer: str, never_across: str = ""
) -> Column:
    # Unclosed spans are also matched and then restored, so the regex does not rescan the text
    # from every subsequent opening delimiter.
    open_span = f"\\{opener}[^\\{closer}{never_across}]*+"
    return F.regexp_replace(text, f"{open_span}\\{closer}|({open_span})", "$1")


def strip_html_tags(text: Column | str) -> Column:
    """Remove HTML tags and keep the text between them. A tag cannot contain a line feed."""
    return _strip_spans(text, "<", ">", never_across=r"\n")


def normalize_spaces(text: Column | str) -> Column:
    """Replace each line feed and each ``&nbsp;`` with a space."""
    return F.regexp_replace(text, r"\n|&nbsp;", " ")


def strip_enclosed(text: Column | str) -> Column:
    """Remove each span from an opening bracket to the nearest closing one, ignoring nesting."""
    for opener, closer in _BRACKET_PAIRS:
        text = _strip_spans(text, opener, closer)
    return text


def strip_symbols_and_digits(text: Column | str) -> Column:
    """Remove digits and symbols, keeping symbols between two word characters, as in ``l'acqua``."""
    infix = f"[{_WORD}]{_SYMBOL}(?=[{_WORD}])"
    return F.regexp_replace(
        F.regexp_replace(text, f"({infix})|{_SYMBOL}", "$1"), r"\p{Nd}", ""
    )


def lower_case(text: Column | str) -> Column:
    """Lowercase with full Unicode rules. Spark's plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def clean_text(text: Column | str) -> Column:
    """Lowercase a field and remove markup, bracketed remarks, digits and symbols outside words.

    The result is not trimmed. Most fields are plain words and only need lowercasing.
    """
    lowered = lower_case(text)
    stripped = strip_symbols_and_digits(strip_enclosed(normalize_spaces(lowered)))
    return F.when(lowered.rlike(r"[^\p{L} ]"), stripped).otherwise(lowered)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated tokens."""
    return F.regexp_count(text, F.lit(f"[^{_SPACE}]+"))


def has_enough_text(text: Column | str) -> Column:
    """Check for at least two non-whitespace characters, the minimum a detector needs."""
    return F.regexp_like(text, F.lit(f"[^{_SPACE}][{_SPACE}]*+[^{_SPACE}]"))


def as_term(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and collapsing whitespace."""
    return F.trim(F.regexp_replace(text, f"[{_SPACE}]+", " "))


def character_grams(text: Column | str) -> Column:
    """Extract all character 1- to 3-grams from the space-padded text, including duplicates."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    patterns = [f"(?s)(?=(.{{{size}}}))." for size in range(1, MAX_NGRAM_LENGTH + 1)]
    return F.concat(
        *[F.regexp_extract_all(padded, F.lit(pattern), 1) for pattern in patterns]
    )
