"""Dimension filters that define a load's scope, with a preset for the consumer price index."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from cubemill.functions.literals import isin_literals

# Measure codes used in ``tab_code``.
INDEX_MEASURE = "1"
MONTHLY_CHANGE_MEASURE = "2"
YEARLY_CHANGE_MEASURE = "3"
TEST_MEASURE = "TEST"

# The ten major expense groups, listed explicitly because totals sit at the same hierarchy level.
MAJOR_GROUPS = {
    "0002": "food",
    "0045": "housing",
    "0054": "utilities",
    "0060": "household_goods",
    "0082": "clothing",
    "0107": "health",
    "0111": "transport",
    "0118": "education",
    "0122": "recreation",
    "0145": "miscellaneous",
}

# Area codes for the nation and the 47 prefectural capitals. Prefecture 40's code ends in 02.
NATIONAL_AREA_CODE = "00000"
CAPITAL_AREA_CODES = """
    01A01 02A01 03A01 04A01 05A01 06A01 07A01 08A01 09A01 10A01
    11A01 12A01 13A01 14A01 15A01 16A01 17A01 18A01 19A01 20A01
    21A01 22A01 23A01 24A01 25A01 26A01 27A01 28A01 29A01 30A01
    31A01 32A01 33A01 34A01 35A01 36A01 37A01 38A01 39A01 40A02
    41A01 42A01 43A01 44A01 45A01 46A01 47A01
""".split()

WINDOW_MONTHS = 60
FULL_LOAD_ROWS = len(MAJOR_GROUPS) * (1 + len(CAPITAL_AREA_CODES)) * WINDOW_MONTHS
MIN_ROWS = 20_000


@dataclass(frozen=True)
class Scope:
    """Allowed codes per dimension. A dimension set to ``None`` is not filtered."""

    measures: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    areas: Sequence[str] | None = None
    months: Sequence[str] | None = None

    def code_lists(self) -> dict[str, list[str]]:
        """Return the allowed codes for each filtered column."""
        codes_by_column = {
            "tab_code": self.measures,
            "category_code": self.categories,
            "area_code": self.areas,
            "time_code": self.months,
        }
        return {
            column: list(codes)
            for column, codes in codes_by_column.items()
            if codes is not None
        }

    def keeps(self) -> Column:
        """Return a predicate for in-scope cells, using ``IN`` filters that push down to Parquet."""
        predicate = lit(True)
        for column, codes in self.code_lists().items():
            predicate &= isin_literals(column, codes)
        return predicate


PRICE_INDEX = Scope(
    measures=(INDEX_MEASURE,),
    categories=tuple(MAJOR_GROUPS),
    areas=(NATIONAL_AREA_CODE, *CAPITAL_AREA_CODES),
)
