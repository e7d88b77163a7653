"""DataFrame-in, DataFrame-out operators.

``captures`` parses and audits the raw capture tree, ``facts`` splits lake
rows into the warehouse facts, ``enrich`` joins facts and lookups,
``reports`` counts and ranks, ``quality`` checks keys, NULLs and
reconciliation, ``approx`` gives one-pass estimates, ``graph`` finds host
components, ``learn`` holds classifiers and anomaly scores, and ``sizing``
guards every broadcast with a size check.
"""
