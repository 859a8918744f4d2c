"""Tokenization, phrase matching and n-grams.

A word is a maximal run of Unicode letters, marks and numbers in lowercased text. No stemming or normalization
is applied, so 'Climate-driven' contains the word 'climate' and 'microclimate' does not.
"""

import unicodedata
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertone.functions.columns import null_to_empty

WORD = r"[\p{L}\p{M}\p{N}]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercased words, in order. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD), 0)


def contains_words(text: Column | str) -> Column:
    """Check whether the text contains any word, without tokenizing it."""
    return null_to_empty(text).rlike(WORD)


def tokenize_keyword(keyword: str | None) -> list[str]:
    """Tokenize a keyword argument. Raise ValueError if it contains no words."""
    char_groups = groupby(
        (keyword or "").lower(), lambda char: unicodedata.category(char)[0] in "LMN"
    )
    tokens = ["".join(chars) for is_word, chars in char_groups if is_word]
    if not tokens:
        raise ValueError(f"the keyword must contain a word, but is {keyword!r}")
    return tokens


def may_contain_any(text: Column, candidates: Sequence[str]) -> Column:
    """Prefilter for a few words by substring. Much cheaper than tokenizing, but allows false positives."""
    if len(candidates) == 1:
        return F.lower(text).contains(candidates[0])
    # Bind the lowercased text through a single-element array so it is computed once for all candidates.
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, candidates), F.lit(False)),
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def contains_phrase(tokens: Column | str, phrase: Sequence[str] | Column) -> Column:
    """Check whether the phrase occurs as consecutive tokens. A Column phrase must be joined by single spaces."""
    if isinstance(phrase, Column):
        return _pad_with_spaces(F.array_join(tokens, " ")).contains(
            _pad_with_spaces(phrase)
        )
    return (
        F.array_contains(tokens, phrase[0])
        if len(phrase) == 1
        else contains_phrase(tokens, F.lit(" ".join(phrase)))
    )


def count_phrase(tokens: Column | str, phrase: Sequence[str]) -> Column:
    """Count occurrences of the phrase, including overlapping ones."""
    return F.regexp_count(
        _pad_with_spaces(F.array_join(tokens, " ")), F.lit(f" (?={' '.join(phrase)} )")
    )


def build_ngrams(tokens: str, length: int) -> Column:
    """Build space-joined n-grams of `length` tokens from a token column."""
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0)))
    return F.transform(
        start_tokens,
        lambda _, index: F.array_join(F.slice(tokens, index + 1, length), " "),
    )


def build_bigrams(tokens: str) -> Column:
    """Build space-joined bigrams from a token column. Bigrams never span a null token."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.array_compact(
        F.zip_with(
            tokens,
            next_tokens,
            lambda first, second: F.concat(first, F.lit(" "), second),
        )
    )
