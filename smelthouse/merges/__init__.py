"""Incrementally merge batches from the CRM feeds into stored tables, avoiding a full reload.

The tables are in the `merged` layer. Each batch has an id, is committed atomically across all tables, and is
idempotent. A batch reads and writes only the data affected by its keys.
"""

LAYER = "merged"
