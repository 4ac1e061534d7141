"""Expressions for parsing and formatting CSV and TSV fields.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Downloads
have per-file schemas and malformed lines must be reported, so their lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. A field with malformed quoting ends at the next separator."""
    field_pattern = f"({_QUOTED_FIELD}|[^{separator}]*+){separator}"
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, separator)
    )


def has_broken_quotes(line: Column, separator: str) -> Column:
    """Check whether a line has an unclosed quote or text after a closing quote."""
    field_pattern = f'(?:{_QUOTED_FIELD}|(?!")[^{separator}]*+){separator}'
    return line.contains('"') & ~F.concat(line, F.lit(separator)).rlike(
        rf"\A(?:{field_pattern})*+\z"
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape embedded quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def quote(text: Column) -> Column:
    """Format text as a TSV field, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[\t"\r\n]'), quoted).otherwise(text)


def parse_double(text: str) -> Column:
    """Parse a column of decimal strings as doubles; return null for invalid input or on overflow."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"IF({text} RLIKE r'{_NUMBER}' AND abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"
    )


def parse_integer(text: str) -> Column:
    """Parse a column of decimal strings as bigints; return null for invalid input or on overflow.

    Values are truncated toward zero as strings, since casting to double would corrupt ids above 2**53.
    """
    mantissa = f"ltrim('-', substring_index(lower({text}), 'e', 1))"
    exponent = f"double(substring_index(lower({text}), 'e', -1))"
    decimal_pos = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    # Cap the padding for huge exponents: 20 extra zeros are enough to overflow a bigint.
    n_digits = f"int(greatest(0, least({decimal_pos}, length({text}) + 20)))"
    shifted = f"rpad(replace({mantissa}, '.'), {n_digits}, '0')"
    return F.expr(
        f"""try_cast(CASE WHEN NOT {text} RLIKE r'{_NUMBER}' THEN NULL
                          WHEN NOT (contains({text}, 'e') OR contains({text}, 'E'))
                          THEN substring_index({text}, '.', 1)
                          ELSE IF({text} LIKE '-%', '-0', '0') || {shifted} END AS BIGINT)"""
    )
