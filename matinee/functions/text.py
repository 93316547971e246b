"""Text normalization and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    greatest,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

# Words are delimited by Unicode whitespace or one of the four ASCII information separators.
WORD_PATTERN = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"
# A token is two or more letters, numbers or underscores of any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Matches anything outside these blocks, which have no decomposable or combining characters: ASCII
# and Latin-1 symbols, punctuation, currency symbols, CJK ideographs and emoji.
DECOMPOSABLE_PATTERN = r"[^\x00-\xbf\u2002-\u20cf\u4e00-\u9fff\x{1f000}-\x{1faff}]"


def strip_accents(text: Column) -> Column:
    """Decompose ``text`` (NFD) and drop its non-spacing marks.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Texts that need no
    normalization stay in the JVM, and the UDF receives null for them instead.
    """

    @pandas_udf(StringType())
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    decomposed = decompose(when(text.rlike(DECOMPOSABLE_PATTERN), text))
    return coalesce(regexp_replace(decomposed, r"\p{Mn}+", ""), text)


def normalized_words(text: Column) -> Column:
    """Split ``text`` into lowercase words without accents, leaving punctuation attached."""
    return regexp_extract_all(strip_accents(lower(text)), lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return the n-grams of ``words`` as space-separated strings."""
    count = greatest(size(words) - n + 1, lit(0))
    ngrams = words
    for offset in range(1, n):
        shifted = F.slice(words, offset + 1, count)
        ngrams = zip_with(
            F.slice(ngrams, 1, count), shifted, lambda a, b: concat_ws(" ", a, b)
        )
    return ngrams


def last_words(words: Column, count: int) -> Column:
    """Return the last ``count`` elements of ``words``, or all of them if there are fewer."""
    return F.slice(words, greatest(size(words) - count + 1, lit(1)), count)


def concat_ordered(text: Column, order_col: str) -> Column:
    """Aggregate non-null texts into a space-separated string in ascending ``order_col`` order.

    Returns null if the group has no non-null text.
    """
    ordered = sort_array(collect_list(struct(order_col, text.alias("text"))))
    return when(F.count(text) > 0, array_join(ordered["text"], " "))
