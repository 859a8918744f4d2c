"""Column expressions for titles, authors and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertone.functions.columns import null_to_empty

AUTHOR_SEPARATOR = ", "


def main_title(titles: Column) -> Column:
    """Return a work's first title with its markup, or '' if there is none."""
    return null_to_empty(F.get(titles, 0))


def format_authors(authors: Column) -> Column:
    """Join authors as 'given family', in order and untrimmed. A missing name part is treated as ''."""
    names = F.transform(
        authors,
        lambda author: F.concat(
            null_to_empty(author.given), F.lit(" "), null_to_empty(author.family)
        ),
    )
    return null_to_empty(F.array_join(names, AUTHOR_SEPARATOR))


def split_author_names(authors_text: Column) -> Column:
    """Split a stored author string into distinct, trimmed, non-empty names."""
    names = F.transform(
        F.split(authors_text, AUTHOR_SEPARATOR), lambda name: F.trim(name)
    )
    return F.array_distinct(F.array_remove(names, ""))


def full_names(authors: Column) -> Column:
    """Return the distinct lowercased names of authors who have both a given and a family name."""
    named_authors = F.filter(
        authors,
        lambda author: (F.trim(author.given) != "") & (F.trim(author.family) != ""),
    )
    return F.array_distinct(
        F.transform(
            named_authors,
            lambda author: F.lower(
                F.concat_ws(" ", F.trim(author.given), F.trim(author.family))
            ),
        )
    )


def registrant_prefix(doi: Column) -> Column:
    """Return a DOI's registrant prefix, or 'unknown' if it has no slash."""
    return F.when(doi.contains("/"), F.substring_index(doi, "/", 1)).otherwise(
        "unknown"
    )
