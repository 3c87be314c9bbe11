"""String expressions for names, paths, identifiers and CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    upper,
    when,
)

from shelflake.schemas import BIGINT, build_schema

FINGERPRINT_SCHEMA = build_schema(high=BIGINT, low=BIGINT)

# Contents of a quoted field. Possessive quantifiers keep matching linear and avoid stack overflow on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',("{_QUOTED_TEXT}"(?=,|\z)|[^,]*+)'
_VALID_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_VALID_RECORD = rf"^{_VALID_CELL}(?:,{_VALID_CELL})*+\z"
_ENDS_IN_UNCLOSED_QUOTE = rf'^(?:{_VALID_CELL},)*+"{_QUOTED_TEXT}\z'
# Capitalised ASCII words separated by single spaces.
_NORMALISED_WORD = r"[A-Z0-9\p{Punct}][a-z0-9\p{Punct}]*+"
_NORMALISED_NAME = rf"^{_NORMALISED_WORD}(?: {_NORMALISED_WORD})*+\z"


def normalise_name(text: Column) -> Column:
    """`' fresh\\tPRODUCE'` as `'Fresh Produce'`; null if only white space is there."""
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    capitalised = transform(
        words,
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    # Fast path: nearly all names are already normalised, and matching them is four times faster than rebuilding them.
    return when(text.rlike(_NORMALISED_NAME), text).when(
        text.rlike(r"\S"), array_join(capitalised, " ")
    )


def file_name(path: Column | str) -> Column:
    """Return the basename of a path, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def fingerprint(*columns: str) -> Column:
    """Compute a 128-bit row hash from string columns, treating nulls as empty strings.

    The probability of any collision among a trillion distinct rows is below 1 in 10 ** 14.
    """
    columns_sql = ", ".join(f"nvl(`{name}`, '')" for name in columns)
    return expr(
        f"struct(xxhash64(1, {columns_sql}) AS high, xxhash64(2, {columns_sql}) AS low)"
    )


def deterministic_uuid(*columns: str) -> Column:
    """Derive a version 8 UUID from the given columns. Unlike `uuid()`, it is stable across retries."""
    digest = sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def strip_bom(text: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return regexp_replace(text, "^\ufeff", "")


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into a variable-length array of untrimmed, non-null fields.

    Fields are comma-delimited and may be double-quoted. Quotes are escaped by doubling; backslashes are
    literal. `from_csv` is unsuitable because it needs a fixed field count and converts empty fields to null.
    """

    def unquote(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",", -1)
    )


def is_valid_csv_record(text: Column) -> Column:
    """Check that every field starting with a quote ends at the next unescaped quote."""
    return ~text.contains('"') | text.rlike(_VALID_RECORD)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether an otherwise valid CSV record ends inside a quoted field and so continues on the next line."""
    return text.rlike(_ENDS_IN_UNCLOSED_QUOTE)
