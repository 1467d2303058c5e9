"""Native column expressions for wall-clock time, decimal arithmetic and text parsing. None use Python UDFs."""
