"""Special-case tax section codes and section normalization helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from katauti.functions.text import normalize_upper, is_blank

NO_SECTION = "NA"
NO_SECTION_SPELLINGS = ("", "NA", "NONE", "NULL")
SALARY_SECTION = "192"
PURCHASE_SECTION = "194Q"


def fill_blank_section(section: Column) -> Column:
    """Replace a blank section with ``NA``, leaving other values unchanged."""
    return when(is_blank(section), NO_SECTION).otherwise(section)


def normalize_section_label(section: Column) -> Column:
    """Normalize a section to its canonical form for use as a training label."""
    normalized = normalize_upper(section)
    return when(~normalized.isin(*NO_SECTION_SPELLINGS), normalized).otherwise(
        NO_SECTION
    )
