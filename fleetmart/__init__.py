"""A layered warehouse and analytics library for IT operations data, built on PySpark."""

from fleetmart.session import build_session
from fleetmart.storage.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
