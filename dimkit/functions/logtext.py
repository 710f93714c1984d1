"""Column builders for ETL error-log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_message(
    severity: Column,
    number: Column,
    state: Column,
    procedure: Column,
    line: Column,
    message: Column,
) -> Column:
    """The five-field log message, or NULL when severity is 0 or NULL.

    NULL parts become empty text (``concat_ws`` skips NULLs); note the label
    ``ErrorLine -`` has no blank before the number, which log readers rely on.
    """
    text = F.concat_ws(
        "",
        F.lit("ErrorNumber - "), number.cast("string"),
        F.lit(" ; ErrorState - "), state.cast("string"),
        F.lit(" ; ErrorProcedure - "), procedure,
        F.lit(" ; ErrorLine -"), line.cast("string"),
        F.lit(" ; ErrorMessage - "), message,
    )
    return F.when(severity > 0, text)


# the labels of a five-field message in their order, each at its first place after the one before
FIVE_FIELDS = (r"(?s)^ErrorNumber - (.*?) ; ErrorState - .*? ; ErrorProcedure - (.*?)"
               r" ; ErrorLine -.*? ; ErrorMessage - ")


def number_and_procedure(message: Column) -> tuple[Column, Column]:
    """The error number and procedure as written in a five-field log message;
    NULL where empty, and both NULL for text of any other form."""
    number, procedure = (F.nullif(F.regexp_extract(message, FIVE_FIELDS, group), F.lit("")) for group in (1, 2))
    return number, procedure
