"""The panel descriptor shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Panel:
    """Names the entity and the integer period column of a long table.

    Operators take a ``Panel`` instead of a container type: the data stays an
    ordinary DataFrame, and the descriptor only says which columns index it.
    """

    entity: str = "country"
    time: str = "year"

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.time]

    def window(self) -> WindowSpec:
        """Rows of one entity ordered by period."""
        return Window.partitionBy(self.entity).orderBy(self.time)
