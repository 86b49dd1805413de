"""Cleaning rules persisted with a warehouse, so callers do not need to supply them."""

from dataclasses import asdict

from smelthouse.plans.gold import FACT_SALES
from smelthouse.plans.silver import Rules
from smelthouse.sources.schemas import PRODUCTS
from smelthouse.storage.table import Labels
from smelthouse.storage.warehouse import Warehouse


def set_rules(warehouse: Warehouse, rules: Rules) -> None:
    """Set the rules for future loads. Existing tables and their readers keep the previous rules until reloaded."""
    warehouse.settings.update(rules_label(rules))


def rules_for_loading(warehouse: Warehouse) -> Rules:
    """Return the rules most recently set or used in a load, or the defaults for a new warehouse."""
    return Rules(**warehouse.settings.read().get("rules", {}))


def loaded_rules(warehouse: Warehouse, layer: str = "gold") -> Rules:
    """Return the rules used to build the live `gold` or `silver` layer."""
    label = warehouse.table(layer, FACT_SALES if layer == "gold" else PRODUCTS).label(
        "rules"
    )
    return Rules(**label) if label else rules_for_loading(warehouse)


def rules_label(rules: Rules) -> Labels:
    """Serialize `rules` as a label that records how a table was built."""
    return {"rules": asdict(rules)}
