"""Business rules for mapping claim fields to transaction fields."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Silver layer constants: the source system name, the prefix characters stripped from claim IDs,
# the claim type labels, and the transaction directions with their claim ID markers.
SILVER_SOURCE_SYSTEM = "Europe 3"
PREFIX_CHARACTERS = f"_{ascii_uppercase}{ascii_lowercase}"
PRIVATE = "Private"
CORPORATE = "Corporate"
UNKNOWN = "Unknown"
PRIVATE_CODE, CORPORATE_CODE = 1, 2
COINSURANCE = "COINSURANCE"
REINSURANCE = "REINSURANCE"
COINSURANCE_MARKER = "CL"
REINSURANCE_MARKER = "RX"


def claim_number(claim_id: Column) -> Column:
    """Strip leading ASCII letters and underscores from a claim ID (`CL_12_B` -> `12_B`). The result may be empty."""
    return F.ltrim(claim_id, F.lit(PREFIX_CHARACTERS))


def type_label(claim_type: Column) -> Column:
    """Map a claim type code to `Private` or `Corporate`. Null and unrecognised codes map to `Unknown`."""
    return (
        F.when(claim_type == PRIVATE_CODE, PRIVATE)
        .when(claim_type == CORPORATE_CODE, CORPORATE)
        .otherwise(UNKNOWN)
    )


def direction(claim_id: Column) -> Column:
    """Derive the transaction direction from a marker anywhere in the claim ID.

    Coinsurance takes precedence over reinsurance. Returns null if there is no marker.
    """
    return F.when(claim_id.contains(COINSURANCE_MARKER), COINSURANCE).when(
        claim_id.contains(REINSURANCE_MARKER), REINSURANCE
    )
