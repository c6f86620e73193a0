"""Analytics queries on customers, products and time periods.

Throughout this package, ``sales`` has one row per sale and includes the derived columns, as
returned by ``get_current_sales`` and ``get_valid_sales`` for Bronze, or by ``with_cents`` for the
persisted Silver table.
"""
