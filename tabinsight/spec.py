"""Column roles of a modelling table.

Operators never hard-code column names; jobs pass a :class:`TableSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

DATE_FEATURES = ("open_year", "open_month", "days_open")


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of a wide table.

    id_col        stable row key (repeated rows repeat it)
    target        numeric label, or None for unlabelled tables
    categoricals  string columns that are one-hot encoded and used as segment keys
    date_col      raw date text from which the date features are derived
    numerics      numeric feature columns, in their natural order
    as_of         reference date for the age in days
    """

    id_col: str
    target: str | None
    categoricals: tuple[str, ...]
    date_col: str
    numerics: tuple[str, ...]
    as_of: str = "2022-12-31"
    date_features: tuple[str, ...] = DATE_FEATURES

    def unlabelled(self) -> "TableSpec":
        return replace(self, target=None)

    def with_numerics(self, numerics) -> "TableSpec":
        return replace(self, numerics=tuple(numerics))


NUMERIC_FEATURES = tuple(f"x{i}" for i in range(1, 201))

RESTAURANTS = TableSpec(
    id_col="restaurant_id",
    target="revenue",
    categoricals=("city", "brand", "type"),
    date_col="open_date",
    numerics=NUMERIC_FEATURES,
)

OPENINGS = RESTAURANTS.unlabelled()

# The five restaurant formats, in the order the brand-by-type matrix reports them.
RESTAURANT_TYPES = ("dine_in", "quick_service", "food_court", "drive_thru", "kiosk")

# Forecast models in leaderboard order; unknown names sort after these by name.
FORECAST_MODEL_ORDER = ("elastic_net", "decision_tree", "random_forest", "gradient_boosted", "tuned_gbt")
