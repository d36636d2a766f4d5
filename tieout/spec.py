"""Reconciliation specification: keys, measures, filters and rounding."""

from dataclasses import dataclass
from typing import Self


class SpecError(ValueError):
    """Raised when a specification is inconsistent or doesn't match the tables it is applied to."""


@dataclass(frozen=True)
class Field:
    """Maps a result column name to its source and target column names."""

    name: str
    source: str
    target: str

    @classmethod
    def named(cls, name: str) -> Self:
        """Create a field with the same name in the results, source and target."""
        return cls(name, name, name)


@dataclass(frozen=True)
class ReconSpec:
    """Specifies how to reconcile two tables.

    Rows that pass their side's filter (a SQL predicate) are summed by ``day`` and ``keys``. Rounding to ``places``
    applies only to the sums, which are then compared. Without a ``day``, the tables are compared as a whole.
    """

    keys: tuple[Field, ...]
    measures: tuple[Field, ...]
    day: Field | None = None
    source_filter: str | None = None
    target_filter: str | None = None
    places: int = 2

    def __post_init__(self) -> None:
        if not self.keys or not self.measures:
            raise SpecError("a comparison needs at least one key and one measure")
        names = ["side", *self.item_names, *self.measure_names]
        if len({name.lower() for name in names}) < len(names) or not all(
            map(str.isidentifier, names)
        ):
            raise SpecError(
                f"result names must be distinct identifiers other than 'side', got {names[1:]}"
            )
        if not 0 <= self.places <= 6:
            raise SpecError(
                f"sums can be rounded to between 0 and 6 places, not {self.places}"
            )

    @property
    def day_names(self) -> list[str]:
        return [self.day.name] if self.day else []

    @property
    def item_names(self) -> list[str]:
        return self.day_names + [key.name for key in self.keys]

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]
