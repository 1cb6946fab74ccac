"""Strict parsing of a single CSV line; ``from_csv`` would silently accept stray and unclosed quotes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def _unquote(field: Column) -> Column:
    return regexp_replace(regexp_replace(field, r'\A"|"\z', ""), '""', '"')


def parse_csv_line(line: str, n_fields: int) -> Column:
    """Parse a line into exactly ``n_fields`` unquoted fields, or return null. Ignores one trailing carriage return."""
    text = expr(
        f"IF(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"
    )
    split_fields = when(
        length(text) - length(replace(text, lit(","))) == n_fields - 1, split(text, ",")
    )
    terminated = concat(text, lit(","))
    regex_fields = transform(
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    # Fast path: most lines contain no quotes, and splitting them is much faster than regex matching.
    return when(~col(line).contains('"'), split_fields).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},){{{n_fields}}}\z"), regex_fields
    )
