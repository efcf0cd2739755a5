"""Text cleaning functions and the four normalized keys used to match names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    btrim,
    concat_ws,
    equal_null,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substring,
    upper,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MAX_FILE_NAME_LENGTH = 80


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return ~rlike(text, lit(r"(?U)\S")).eqNullSafe(True)


def normalize_lower(text: ColumnOrName) -> Column:
    """Strip and lowercase text to build the join key for ledger groups and override vendors."""
    return lower(strip(text))


def normalize_upper(text: ColumnOrName) -> Column:
    """Strip and uppercase text to build the join key for names and PANs when reconciling books with returns."""
    return upper(strip(text))


def party_key(name: ColumnOrName) -> Column:
    """Build a vendor's lookup key for the ledger master, ignoring case and spaces but keeping punctuation."""
    return replace(normalize_lower(name), lit(" "))


def ledger_key(name: ColumnOrName) -> Column:
    """Build a ledger's section cache key, which may be empty. ``Fix & Mend A/c`` becomes ``fix mend ac``."""
    cleaned = array_join(
        regexp_extract_all(lower(name), lit(r"[a-z0-9 \p{IsWhite_Space}]+"), 0), ""
    )
    return array_join(regexp_extract_all(cleaned, lit("[a-z0-9]+"), 0), " ")


def words(key: ColumnOrName) -> Column:
    """Split a ledger key into words, preserving their order."""
    return array_remove(split(key, " "), "")


def safe_file_name(name: ColumnOrName) -> Column:
    """Return the name if it is a portable file name, else sanitize and truncate it and add a hash for uniqueness."""
    sanitized = substring(
        regexp_replace(name, "[^A-Za-z0-9._-]", "_"), 1, MAX_FILE_NAME_LENGTH
    )
    is_safe = equal_null(sanitized, name) & sanitized.rlike(r"\A[A-Za-z0-9]")
    return when(is_safe, sanitized).otherwise(concat_ws("~", sanitized, md5(name)))


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as ``Yes`` or ``No`` for reports. Null becomes ``No``."""
    return when(flag, "Yes").otherwise("No")


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
