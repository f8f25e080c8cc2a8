"""Text column functions: markup removal, sentence splitting and tokens.

All are regular-expression and array expressions evaluated inside the JVM;
a line is handled within its own row, so splitting and tokenising never
shuffle.  Patterns use Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A span from '<' to the next '>' (tags and comments alike).
MARKUP_SPAN = r"<[^>]*>"

# The basic character entities and what they stand for, decoded once.
# "&amp;" is decoded last so that "&amp;lt;" becomes "&lt;", not "<".
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

# Tokens, longest match first at each point:
#   a title with its period (Mr., Mrs., Ms., Dr.);
#   a number of digit groups joined by single commas or periods (35.00, 1,250.00);
#   a word: letters of any script and digits, with inner apostrophes;
#   any other single non-space character.
TITLE_TOKEN = r"(?:Mrs|Mr|Ms|Dr)\."
NUMBER_TOKEN = r"[0-9]+(?:[.,][0-9]+)+"
WORD_TOKEN = r"[\p{L}\p{Nd}]+(?:'[\p{L}\p{Nd}]+)*"
# White space is that of Unicode, the no-break space included.
SPACE = r"\s\x{85}\p{Z}"
TOKEN_PATTERN = f"{TITLE_TOKEN}|{NUMBER_TOKEN}|{WORD_TOKEN}|[^{SPACE}]"

NUMBER_PATTERN = r"^[0-9]+(?:[.,][0-9]+)*$"

# Sentence ends: '.', '!' or '?' with any directly following closing quotes,
# followed by white space or the end of the text.  The period of a title is none.
# Starting with one set of characters lets the search skip all others quickly.
SENTENCE_END = (r"[.!?](?<!(?<![\p{L}\p{Nd}])(?:Mrs|Mr|Ms|Dr)\.)"
                f"[\"'”’]*(?=[{SPACE}]|$)")
# What a line holds between the white space around it; blank lines hold nothing.
LINE_CONTENT = rf"[^{SPACE}](?:[^\r\n]*[^{SPACE}])?"


def strip_markup(text: Column) -> Column:
    """Remove every '<'...'>' span, then decode the basic entities once."""
    out = F.regexp_replace(text, MARKUP_SPAN, "")
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def sentences(text: Column) -> Column:
    """Sentences of a text as ``array<string>``, in order, trimmed, empty ones dropped.

    A sentence ends after '.', '!' or '?' (plus closing quotes) followed by
    white space or the end, except the period of Mr, Mrs, Ms or Dr; a line
    break always ends one.  Null or blank text gives an empty array.
    """
    # A line break ends a sentence anyway, so it also marks the ends found here.
    marked = F.regexp_replace(text, SENTENCE_END, "$0\n")
    found = F.regexp_extract_all(marked, F.lit(LINE_CONTENT), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def has_text(text: Column) -> Column:
    """True when the text is neither null nor blank."""
    return F.coalesce(text.rlike(f"[^{SPACE}]"), F.lit(False))


def has_sentences(text: Column) -> Column:
    """True when the text yields at least one sentence: something other than
    white space remains once markup is removed (decoded entities are never
    white space).  Much cheaper than splitting."""
    return has_text(F.regexp_replace(text, MARKUP_SPAN, ""))


def tokens(sentence: Column) -> Column:
    """Ordered tokens of a sentence, punctuation included; white space dropped."""
    return F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0)


def word_set(toks: Column) -> Column:
    """Distinct tokens, case-sensitive, sorted by binary text order."""
    return F.sort_array(F.array_distinct(toks))
