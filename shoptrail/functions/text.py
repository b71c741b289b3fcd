"""Parsers for the string columns in the shop's tables: id lists, search keywords and JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

# An entry in a comma-separated list is a valid id if it is 1 to 18 digits, so it fits a bigint.
_ID_ENTRY = r"(?:\A|,) *+([0-9]{1,18}) *+(?=,|\z)"
_MALFORMED_ENTRY = r"(?:\A|,)(?! *+[0-9]{0,18} *+(?:,|\z))"

_WHITESPACE = r" \t\r\n"

# Matches up to and including the next JSON number that Spark would reformat, such as -0 or 1e3.
_REFORMATTED_NUMBER = (
    r"(?:-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"
)
_UP_TO_REFORMATTED_NUMBER = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_REFORMATTED_NUMBER}))*+:\s*+)({_REFORMATTED_NUMBER})'


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def parse_ids(column: str) -> Column:
    """Parse comma-separated ids, keeping order and duplicates and skipping non-ids; never null."""
    entries = f"regexp_extract_all({column}, r'{_ID_ENTRY}', 1)"
    return F.expr(f"coalesce(cast({entries} AS array<bigint>), array())")


def has_malformed_id(comma_list: ColumnOrName) -> Column:
    """Check whether a comma-separated list has an entry that is neither blank nor a valid id."""
    return F.coalesce(as_column(comma_list).rlike(_MALFORMED_ENTRY), F.lit(False))


def split_list(comma_list: ColumnOrName) -> Column:
    """Split a comma-separated list into its non-empty entries, without trimming; never null."""
    return F.array_remove(F.split(F.coalesce(comma_list, F.lit("")), ","), "")


def search_term(keyword: ColumnOrName) -> Column:
    """Lowercase a keyword and normalize its whitespace; null if it is blank."""
    normalized = F.trim(F.regexp_replace(F.lower(keyword), f"[{_WHITESPACE}]+", " "))
    return F.when(as_column(keyword).rlike(f"[^{_WHITESPACE}]"), normalized)


def parse_json_fields(
    text: ColumnOrName, keys: Sequence[str], unquoted_keys: bool = False
) -> Column:
    """Parse top-level ``keys`` into a struct of strings; null unless ``text`` is one JSON object.

    Spark stops parsing after the first JSON value. To detect trailing content, the text is parsed
    as the first element of an array. The second is a sentinel containing the text's digest, which
    the input cannot forge, and must be parsed intact. Numbers keep their original formatting.
    """
    fields = ", ".join(f"`{key}`: string" for key in [*keys, "_digest"])
    options = {
        "allowUnquotedFieldNames": str(unquoted_keys).lower(),
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    digest = F.sha2(text, 256)
    numbers_quoted = F.regexp_replace(text, _UP_TO_REFORMATTED_NUMBER, '$1"$2"')
    wrapped = F.concat(
        F.lit("["), numbers_quoted, F.lit(',{"_digest":"'), digest, F.lit('"}]')
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & (F.get(parsed, 1)["_digest"] == digest)
        return F.when(is_valid, F.get(parsed, 0).dropFields("_digest"))

    # Bind the result to a lambda variable so the text is parsed once, however often it is used.
    parsed = F.from_json(wrapped, f"array<struct<{fields}>>", options)
    return F.transform(F.array(parsed), extract_if_valid)[0]


def product_status(extend_info: ColumnOrName) -> Column:
    """Extract ``product_status`` from a product's JSON details as a string; null if missing."""
    return parse_json_fields(extend_info, ["product_status"])["product_status"]
