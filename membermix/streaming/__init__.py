"""Structured Streaming jobs that incrementally update persisted tables.

None of them sets a watermark: terminals deliver orders days late and some clocks are years ahead,
so a watermark would silently drop sales. Spark's state store is therefore used only for aggregates
whose size is bounded by the number of stores and dates. State that grows with order volume is
persisted in tables instead, and each micro-batch looks up only the keys it affects.
"""
