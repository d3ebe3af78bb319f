"""Spreadsheet exports whose real header sits in some row of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promote_header(sheet: DataFrame, row_col: str, header_row: int) -> DataFrame:
    """Use row ``header_row`` (0-based, by ``row_col``) as the header and drop rows up to it.

    Only the single header row is brought to the driver to name the columns; a NULL or blank
    header cell is named ``col_<i>``. The data rows never leave the executors.
    """
    cells = [c for c in sheet.columns if c != row_col]
    head = sheet.filter(F.col(row_col) == header_row).select(*cells).limit(1).collect()
    names = []
    for i, c in enumerate(cells):
        v = head[0][c] if head else None
        names.append(v.strip() if isinstance(v, str) and v.strip() else f"col_{i}")
    body = sheet.filter(F.col(row_col) > header_row).select(*cells)
    return body.toDF(*names)
