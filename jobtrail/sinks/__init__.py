"""Writers: tables written beside their inputs, and the JDBC ledger upsert."""

from jobtrail.sinks.tables import write_new_table

__all__ = ["write_new_table"]
