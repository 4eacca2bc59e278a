"""SQL expressions for parsing the lines and cells of input CSV files."""

from __future__ import annotations

from tabprep.functions.sql import NAN, text
from tabprep.functions.values import is_finite

# Tokens treated as missing values: the empty string and the usual spreadsheet and pandas NA markers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Spark's cast is too permissive for validating numbers: it also accepts "1.5f", "0x1p3" and "Infinity".
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+[0-9]{1,18}+ *+\z"

# Only digits, signs, decimal points and commas, in a line too short for any number to overflow a double.
_PLAIN_NUMERIC_LINE = r"\A[+-9]{0,308}+\z"

# A field with its leading comma: either quoted, with inner quotes escaped by doubling, or unquoted.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_QUOTED_FIELD = r'\A"(?:[^"]++|"")*+"\z'

# Complete fields followed by one with an unclosed quote. A quote inside an unquoted field is a literal character.
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def is_blank(line: str) -> str:
    return f"({line} IS NULL OR trim({line}) = '')"


def ends_within_quotes(line: str) -> str:
    return f"""(contains({line}, '"') AND {line} RLIKE {text(_UNCLOSED_QUOTE)})"""


def stays_within_quotes(line: str) -> str:
    """Like ``ends_within_quotes``, but for a line that starts inside a quoted field."""
    prefixed_line = f"""concat('"', {line})"""
    return f"""(NOT contains({line}, '"') OR {prefixed_line} RLIKE {text(_UNCLOSED_QUOTE)})"""


def fields(line: str, quoting: bool) -> str:
    """Split a line into cells. Without ``quoting``, every comma is a delimiter."""
    comma_split = f"split({line}, ',')"
    if not quoting:
        return comma_split
    raw_fields = f"regexp_extract_all(concat(',', {line}), {text(_FIELD)})"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    cells = f"transform({raw_fields}, field -> if(field RLIKE {text(_QUOTED_FIELD)}, {unquoted}, field))"
    return f"""if(contains({line}, '"'), {cells}, {comma_split})"""


def count_fields(line: str, quoting: bool) -> str:
    """Count the fields in a line, splitting it only when quotes need to be parsed."""
    unquoted_count = (
        f"(octet_length({line}) - octet_length(replace({line}, ',', '')) + 1)"
    )
    return (
        f"""if(contains({line}, '"'), size({fields(line, quoting)}), {unquoted_count})"""
        if quoting
        else unquoted_count
    )


def is_missing(cell: str) -> str:
    """Check whether a cell is a missing-value token or null, which represents a cell past the end of its row."""
    return f"({cell} IS NULL OR {cell} IN ({', '.join(map(text, MISSING_TOKENS))}))"


def is_integer(cell: str) -> str:
    """Check whether a cell is an integer of at most 18 digits, with no decimal point or exponent."""
    return f"(NOT contains({cell}, '.') AND {cell} RLIKE {text(_INTEGER)})"


def is_plain(line: str) -> str:
    """Check whether a line's cells can be validated by casting alone, which avoids a regex match per cell."""
    return f"({line} RLIKE {text(_PLAIN_NUMERIC_LINE)})"


def parse_decimal(cell: str) -> str:
    """Parse a finite ASCII decimal as a double; anything else becomes null."""
    value = f"try_cast({cell} AS double)"
    return f"if({cell} RLIKE {text(_DECIMAL)} AND {is_finite(value)}, {value}, NULL)"


def parse_number_or_nan(cell: str, is_plain_line: str) -> str:
    """Parse a cell as a double. Missing cells become null, and other non-numeric cells become NaN."""
    return f"""CASE
        WHEN {is_plain_line} AND {cell} != '' THEN coalesce(try_cast({cell} AS double), {NAN})
        WHEN NOT {is_missing(cell)} THEN coalesce({parse_decimal(cell)}, {NAN})
    END"""


def parse_exact_integer(cell: str, value: str) -> str:
    """Parse a decimal cell as an exact bigint (2.0 becomes 2), or null if it does not represent one.

    ``value``, the cell parsed as a double, is not enough: it loses precision on large integers and long fractions.
    The cell is an integer if and only if its nearest integer has the same significant digits.
    """

    def significant_digits(number: str) -> str:
        return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"

    rounded = f"try_cast(try_cast(trim({cell}) AS decimal(38, 0)) AS bigint)"
    return f"""CASE
        WHEN {is_integer(cell)} THEN try_cast({cell} AS bigint)
        WHEN {value} = 0 THEN if({significant_digits(cell)} = '', 0L, NULL)
        WHEN abs({value}) BETWEEN 1D AND 1E19D
            THEN if({significant_digits(cell)} = {significant_digits(f"string({rounded})")}, {rounded}, NULL)
    END"""
