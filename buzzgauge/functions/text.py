"""Caption tokenization."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a token delimited by Unicode whitespace, excluding handles and URLs. The group captures
# the span from its first to its last alphanumeric character.
_CLEAN_WORD_PATTERN = (
    r"(?U)(?<!\S)(?!@|https?://)[^\s\p{L}\p{N}]*+([\p{L}\p{N}](?:\S*[\p{L}\p{N}])?)"
)
# Advances one word per match. The lookahead group captures the current word and the next one.
_BIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]+))[^ ]+ "


def split_words(text: Column | str) -> Column:
    """Split a caption on every space, preserving case, punctuation and empty tokens."""
    return F.split(text, " ")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in a caption."""
    return F.array_distinct(split_words(text))


def split_clean_words(text: Column) -> Column:
    """Split a caption into lowercase words, removing surrounding punctuation, URLs and handles."""
    return F.regexp_extract_all(_normalize_text(text), F.lit(_CLEAN_WORD_PATTERN), 1)


def distinct_clean_words(text: Column) -> Column:
    """Return the distinct words from `split_clean_words`."""
    return F.array_distinct(split_clean_words(text))


def distinct_bigrams(words: Column) -> Column:
    """Return the distinct bigrams in an array of non-empty words, each joined by a space."""
    return F.array_distinct(
        F.regexp_extract_all(F.array_join(words, " "), F.lit(_BIGRAM_PATTERN), 1)
    )


def _normalize_text(text: Column) -> Column:
    """Normalize to NFC and lowercase. Spark has no Unicode normalization, so non-ASCII captions use a Python UDF."""

    @F.arrow_udf("string")
    def normalize_unicode(captions: pa.Array) -> pa.Array:
        return pa.array(
            [
                c and unicodedata.normalize("NFC", c).lower()
                for c in captions.to_pylist()
            ],
            pa.string(),
        )

    is_ascii = F.octet_length(text) == F.length(text)
    # Avoid `lower`: it makes every executor build its Unicode case tables first, which takes seconds.
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, lowercased).otherwise(
        normalize_unicode(F.when(~is_ascii, text))
    )
