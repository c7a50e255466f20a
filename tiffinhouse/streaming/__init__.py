"""Streaming jobs that incrementally update tables from file sources.

Settlements must include arbitrarily late data, so state cannot be bounded by a watermark. These jobs therefore
keep state in warehouse tables instead of Spark's state store: each micro-batch reads only the state it affects,
hot keys are pre-aggregated before the shuffle, and the state can be queried directly.
"""
