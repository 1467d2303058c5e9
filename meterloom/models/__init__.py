"""Models trained on meter readings.

Per-meter models are fitted in the task that holds the meter's history, whose size is bounded by the number of dates.
Global models are fitted from fixed-size aggregates or samples computed across all tasks.
"""
