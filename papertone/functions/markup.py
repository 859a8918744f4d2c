"""Parsing and cleaning of JATS markup in publisher abstracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertone.functions.columns import null_to_empty

# Tag patterns used by the feeds' cleaning rules.
_OPENING_TAG = "<jats:[^>]*>"
_CLOSING_TAG = "</jats:[^>]*>"
_PARAGRAPH = "(?s)<jats:p>(.*?)</jats:p>"

# Unicode whitespace and the four ASCII separators. The lookbehind keeps matching linear on long interior runs.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_OUTER_SPACE = rf"\A{_SPACE}++|{_SPACE}(?<!{_SPACE}{_SPACE}){_SPACE}*+\z"

_TAG_NAME = "</?([A-Za-z][A-Za-z0-9:-]*)"
_ENTITY_NAME = "&(#?[A-Za-z0-9]++);"


def without_jats_tags(abstract: Column) -> Column:
    """Strip JATS tags without inserting separators, then trim whitespace. Other markup is preserved."""
    untagged = F.regexp_replace(
        F.regexp_replace(null_to_empty(abstract), _OPENING_TAG, ""), _CLOSING_TAG, ""
    )
    return F.regexp_replace(untagged, _OUTER_SPACE, "")


def paragraph_text(abstract: Column) -> Column:
    """Extract only the contents of attribute-free `<jats:p>` elements, joined by newlines. Nested tags are kept."""
    return F.array_join(
        F.regexp_extract_all(null_to_empty(abstract), F.lit(_PARAGRAPH), 1), "\n"
    )


def _names(text: Column, pattern: str) -> Column:
    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 1),
        lambda name: F.lower(name),
    )


def tag_names(text: Column) -> Column:
    """Extract the lowercased name of every opening and closing tag."""
    return _names(text, _TAG_NAME)


def entity_names(text: Column) -> Column:
    """Extract the lowercased name of every entity, such as 'amp' or '#8217'."""
    return _names(text, _ENTITY_NAME)
