"""Shipment, fleet and device telemetry analytics on Spark DataFrames.

The package is a library of DataFrame operators over one domain model:
companies own products and shipments, trucks carry shipments and report GPS
pings, delivery sites read RFID tags, and devices authenticate against a
registry.  Reports, validation, batch state transitions, retention and
streaming ingest are all expressed with Spark's built-in functions so that
Catalyst can prune, push down and plan them.
"""

from cargowatch.model import Tables

__all__ = ["Tables"]
