"""basketlens: customer segmentation of grocery purchase lines on Apache Spark.

Purchase lines and the product catalogue become per-member recency, frequency,
spend and category-diversity features; members are scored by exact quartiles,
segmented by rules and clustered (k-means, Gaussian mixture, Ward); labellings
are compared and reported.  Every step is a DataFrame job, so it scales with
the cluster rather than with one machine.
"""

__version__ = "0.1.0"
