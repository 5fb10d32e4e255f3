"""Unicode normalization and word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    when,
)

# Text containing only code points below the combining marks (U+0300) is already in NFC.
_MAYBE_NON_NFC_PATTERN = r"[^\x00-\u02ff]"
_WORD_PATTERN = r"\p{L}++"


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so a pandas UDF handles text that may need it."""
    normalize_udf = pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")
    return coalesce(normalize_udf(when(text.rlike(_MAYBE_NON_NFC_PATTERN), text)), text)


def tokenize_words(text: Column) -> Column:
    """Extract runs of letters as lowercase, NFC-normalized tokens, preserving order and accents."""
    return regexp_extract_all(lower(normalize_nfc(text)), lit(_WORD_PATTERN), 0)
