"""A Data Vault warehouse for a genome sequencing centre, loaded and queried with PySpark."""

from seqledger.catalog import MODELS, build, select
from seqledger.errors import WarehouseError
from seqledger.plans.load import Inputs, Load
from seqledger.plans.warehouse import Upstream, Warehouse
from seqledger.sources.deliveries import Deliveries
from seqledger.sources.tables import Sources

__all__ = [
    "MODELS",
    "Deliveries",
    "Inputs",
    "Load",
    "Sources",
    "Upstream",
    "Warehouse",
    "WarehouseError",
    "build",
    "select",
]
