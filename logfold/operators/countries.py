"""Join per-country totals to map geometries."""

from pyspark.sql import DataFrame


def join_countries(
    totals: DataFrame, countries: DataFrame, code_col: str, keep_all: bool = True
) -> DataFrame:
    """Join ``totals`` to ``countries`` on an exact match between ``code_col`` and ``iso2``.

    With ``keep_all``, countries without a total are retained so the map still renders them. Codes
    that match no country have no geometry and are dropped.
    """
    how = "left" if keep_all else "inner"
    return countries.join(totals.withColumnRenamed(code_col, "iso2"), "iso2", how)
