"""DataFrame -> DataFrame building blocks.

cleaning (token nulling, key and code checks), panel (totals, shares, trailing
history), features, ranking (leaders, distributed rank), quantiles (exact and
approximate), scaling, evaluation (splits, metrics, selection, sampling), models,
explain (importances, TreeSHAP), forecast (next-month rows, CSV sink) and
quality (typing, quarantine, audit, de-duplication, corrections).
"""
