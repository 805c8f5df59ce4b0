"""candela: intraday options analytics on Spark.

Bars, indicators and signals from tick feeds; contract selection, pricing and
risk-capped sizing; a trade ledger with exits, caps and daily loss limits; feed
decoding, reconciliation and data-quality reports; batch jobs in
``candela.plans`` and Structured Streaming jobs in ``candela.streaming``.
"""

__version__ = "0.1.0"
