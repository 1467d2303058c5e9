"""Tables that are updated incrementally from a stream of readings.

Late data is never dropped, and results do not depend on batch boundaries, arrival order, restarts or replays.
The trade-off is that state grows with the history, so it is stored on disk.
"""
