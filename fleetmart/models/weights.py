"""Store linear models as tables of feature weights.

The tables are human-readable, and scoring needs only a column expression.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import explode, from_json, lit

from fleetmart.storage.warehouse import Table, Warehouse

INTERCEPT = "(intercept)"

# Models train on local dates before this cutoff and score dates on or after it.
SCORING_START = dt.date(2026, 3, 1)

# Digits beyond this precision vary with task completion order.
_WEIGHT_DECIMALS = 6


def weights_to_map(weights: Mapping[str, float]) -> Column:
    """Return the weights as a constant map column."""
    return from_json(lit(json.dumps(weights)), "map<string,double>")


def store_weights(
    warehouse: Warehouse, table: Table, weights: Mapping[str, float]
) -> None:
    """Overwrite the model table with the rounded weights."""
    rounded = {
        feature: round(float(weight), _WEIGHT_DECIMALS)
        for feature, weight in weights.items()
    }
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.replace(
        table,
        one_row.select(explode(weights_to_map(rounded)).alias("feature", "weight")),
    )


def load_weights(warehouse: Warehouse, table: Table) -> dict[str, float]:
    """Collect a stored model to the driver. Its size depends on feature count, not data volume."""
    return {row.feature: row.weight for row in warehouse.read(table).collect()}
