"""The 27-field vehicle record layout and the constants of the scoring rule."""

from __future__ import annotations

# Field names of the delivered CSV layout, in field order (positions 0-26).
VEHICLE_FIELDS = (
    "file", "year", "manufacturer", "model", "description", "euro_standard",
    "tax_band", "transmission", "transmission_type", "engine_capacity", "fuel_type",
    "urban_metric", "extra_urban_metric", "combined_metric",
    "urban_imperial", "extra_urban_imperial", "combined_imperial",
    "noise_level", "co2", "thc_emissions", "co_emissions", "nox_emissions",
    "thc_nox_emissions", "particulates",
    "fuel_cost_6000_miles", "fuel_cost_12000_miles", "date_of_change",
)
WIDTH = len(VEHICLE_FIELDS)

# The eight factors of the score, multiplied in this order before the fuel cost.
SCORE_FACTORS = (
    "urban_metric", "extra_urban_metric", "combined_metric",
    "urban_imperial", "extra_urban_imperial", "combined_imperial",
    "noise_level", "co2",
)
# The two emission figures that the score's notes meant to include as well.
EMISSION_FACTORS = ("co_emissions", "nox_emissions")

# Fuel type text that marks a fully electric car; compared exactly.
ELECTRIC_FUEL = "Electricity"

COST_6000 = "fuel_cost_6000_miles"
COST_12000 = "fuel_cost_12000_miles"

# Defaults of the ranking job: the cluster to rank and how many makers to report.
DEFAULT_CLUSTER = 4
DEFAULT_TOP_N = 10
DEFAULT_K = 5
DEFAULT_ITERATIONS = 10


def position(name: str) -> int:
    """0-based position of a field in the CSV layout."""
    return VEHICLE_FIELDS.index(name)
