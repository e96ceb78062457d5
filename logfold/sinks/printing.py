"""Print a DataFrame of any size as a text table."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column

# Number of rows buffered at a time. Column widths are computed per page.
_ROWS_PER_PAGE = 1000


def print_table(title: str, df: DataFrame) -> None:
    """Print all rows without truncating values, fetching one partition at a time."""
    string_cols = (
        F.coalesce(column(name).cast("string"), F.lit("NULL")) for name in df.columns
    )
    lines = itertools.chain([df.columns], df.select(*string_cols).toLocalIterator())
    print(title)
    for page in itertools.batched(lines, _ROWS_PER_PAGE):
        widths = [max(map(len, values)) for values in zip(*page)]
        for row in page:
            print("|", " | ".join(map(str.ljust, row, widths)), "|")
    print()
