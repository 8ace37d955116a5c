"""Retail recommendations on Spark.

Jobs over a chain's till data: cleaning and profiling of receipt lines, a
keyed product catalog, baskets and histories, implicit-feedback factors and
basket embeddings, customer recommendations, similar products, product
clusters, quality metrics, and batch or streaming answers for till scans.
The jobs live in ``shelfwise.plans``; ``python -m shelfwise list`` names them.
"""

__version__ = "0.1.0"
