"""Token-array expressions.

The upstream tokens are normalised the same way everywhere: the array's
non-null elements are joined on commas, the whole string is lower-cased
(Java's Unicode rules, so a word-final capital sigma becomes the final
form: ``ΟΔΟΣ`` -> ``οδος``) and split on commas again.  A token that held a
comma becomes two tokens in place, empty tokens stay, and a null or empty
array becomes ``[""]``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tokens(tokens) -> Column:
    """Join on commas, lower-case, split on commas (trailing empties kept)."""
    return F.split(F.lower(F.concat_ws(",", _col(tokens))), ",", -1)


def drop_short_tokens(tokens, min_len: int = 3) -> Column:
    """Keep tokens of at least ``min_len`` code points, in order."""
    return F.filter(_col(tokens), lambda t: F.char_length(t) >= F.lit(min_len))


def remove_stopwords(tokens, stop_words: list[str]) -> Column:
    """Drop tokens found in ``stop_words`` (already lower-cased), keeping
    order and repeats.

    The list becomes a hashed ``INSET`` membership test inside the lambda, so
    the cost per token does not grow with the list.  Tokens produced by
    :func:`normalize_tokens` are lower case already, which makes the match
    case-insensitive.
    """
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def join_tokens(tokens, sep: str = ",") -> Column:
    """Render an array of terms as one separated string."""
    return F.concat_ws(sep, _col(tokens))


MARKS = regex.compile(r"\p{M}+")
WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def words_in(text: str | None) -> list[str]:
    """The words of a raw text in order: runs of letters and decimal digits, without
    accents, in lower case and composed form.  A null text has none."""
    bare = MARKS.sub("", unicodedata.normalize("NFD", text or ""))
    return [unicodedata.normalize("NFC", word.lower()) for word in WORD.findall(bare)]


def text_words(text) -> Column:
    """:func:`words_in` of a column.  Spark SQL has no Unicode normalisation, so
    this runs in Python, a batch of texts at a time."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([words_in(text) for text in texts], dtype=object)

    return split(_col(text))


def fold_name(name) -> Column:
    """A name without outer blanks, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(_col(name))), F.lit(""))
