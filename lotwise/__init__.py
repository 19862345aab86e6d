"""Yield and sensor analytics for wafer fabs on Apache Spark."""

from lotwise.model import Model
from lotwise.sources.tables import read_model, read_table
from lotwise.sources.warehouse import Warehouse

__all__ = ["Model", "Warehouse", "read_model", "read_table"]
