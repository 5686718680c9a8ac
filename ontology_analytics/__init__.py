"""Gene-disease association analytics on Spark.

Counts distinct genes associated with a disease or its direct parents and
children in a disease ontology, for batches or streams of (gene, disease)
queries, plus the hierarchy, data-quality and sketch reports around that
count. Every job is a lazy DataFrame plan built from Spark's own operators.
"""

__version__ = "0.1.0"
