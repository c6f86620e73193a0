"""Column expressions: money, time, text parsing, masking and Python UDFs."""
