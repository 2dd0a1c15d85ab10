"""The item dictionary, which maps chart items to variables and their labels to scores."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

# Up to this many items, the dictionary is broadcast and an item id filter is pushed down to the chart scan.
MAX_BROADCAST_ITEMS = 10_000


class ItemDictionary:
    """A `chart_items` lookup table and the metadata needed to build query plans."""

    def __init__(self, items_df: DataFrame):
        self.items = items_df

    @cached_property
    def _rows(self) -> list[Row] | None:
        """All items collected to the driver, or None if there are more than `MAX_BROADCAST_ITEMS`."""
        rows = self.items.take(MAX_BROADCAST_ITEMS + 1)
        return rows if len(rows) <= MAX_BROADCAST_ITEMS else None

    def only(self, *variables: str) -> "ItemDictionary":
        """Return the dictionary filtered to the given variables."""
        return ItemDictionary(self.items.filter(col("variable").isin(*variables)))

    def variables(self) -> list[str]:
        """Return the sorted distinct variables, each of which is a column of the wide chart."""
        rows = self._rows or self.items.select("variable").distinct().collect()
        return sorted({row.variable for row in rows})

    def scores(self, variable: str) -> dict[str, int | None]:
        """Map a variable's labels, in vocabulary order, to the score of their first occurrence."""
        rows = (
            self._rows
            or self.only(variable).items.filter("size(choices) > 0").collect()
        )
        scores: dict[str, int | None] = {}
        for row in sorted(rows, key=lambda row: row.itemid):
            if row.variable == variable:
                for choice in filter(None, row.choices or ()):
                    scores.setdefault(choice.text, choice.score)
        return {text: score for text, score in scores.items() if text is not None}

    def join(self, events_df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `variable`, `label` and `choices` to each chart row. An inner join drops unmapped items."""
        if self._rows is None:
            return events_df.join(self.items, "itemid", how)
        if how == "inner" and self._rows:
            events_df = events_df.filter(
                f"itemid IN ({', '.join(str(row.itemid) for row in self._rows)})"
            )
        return events_df.join(broadcast(self.items), "itemid", how)
