"""Text normalisation, tokenisation and phrase extraction."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    zip_with,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents and other combining marks, regardless of Unicode form."""

    # Spark has no built-in Unicode normalisation. The UDF is nested so that it is pickled by value
    # and executors do not need this package installed.
    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return lower(regexp_replace(decompose(text), r"\p{M}", ""))


def collapse_spaces(text: Column) -> Column:
    """Trim the text and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " +", " ")


def tokenize(text: Column | str) -> Column:
    """Split text into normalised words and clause-delimiting punctuation."""
    return regexp_extract_all(normalize_text(text), lit(r"\p{L}+|[.,;:!?()\n]"), 0)


def extract_phrases(token_column: str) -> Column:
    """Extract unigrams and within-clause bigrams from a column produced by ``tokenize``."""
    next_tokens = F.slice(token_column, 2, size(token_column))
    bigrams = zip_with(token_column, next_tokens, lambda a, b: concat(a, lit(" "), b))
    return F.filter(
        concat(token_column, bigrams), lambda phrase: phrase.rlike(r"^[\p{L} ]++\z")
    )
