"""Column expressions for taxpayer IDs: the PAN and the GSTIN that embeds it."""

from pyspark.sql import Column
from pyspark.sql.functions import length, substring, upper, when

from katauti.functions.text import ColumnOrName, strip

PAN_PATTERN = "[A-Z]{5}[0-9]{4}[A-Z]"
PAN_NOT_FOUND = "PAN not found"
INDIVIDUAL_HOLDER_TYPE = "P"


def is_well_formed_pan(pan: Column) -> Column:
    return pan.rlike(rf"\A{PAN_PATTERN}\z")


def embedded_pan(gstin: ColumnOrName) -> Column:
    """Extract the PAN (characters 3 to 12) from a GSTIN, or return null if the GSTIN is too short."""
    gstin = strip(gstin)
    return when(length(gstin) >= 12, substring(gstin, 3, 10))


def could_be_pan(text: Column) -> Column:
    """Loosely validate a manually entered PAN: it must contain at least four digits."""
    return text.rlike(r"\A(?:[^0-9]*+[0-9]){4}")


def pan_holder_type(pan: ColumnOrName) -> Column:
    """Return the PAN's fourth character, which distinguishes individuals from firms."""
    return upper(substring(strip(pan), 4, 1))
