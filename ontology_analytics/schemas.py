"""Column names and the required input contracts.

Every job addresses columns through these names so that a rename happens in
one place. The required schemas are lists of ``(name, type)`` pairs in the
order that ``require_columns`` projects them.
"""

from __future__ import annotations

GENE = "gene_id"
DISEASE = "disease_id"
CHILD = "disease_id_child"
PARENT = "disease_id_parent"
RELATED = "related_disease"
RELATION = "relation"
QUERY = "Query"
RESULT = "Result"
REQUEST = "request_id"
BATCH = "batch_id"
SUBMITTED = "submitted_at"
PAIR = "pair"
DATASOURCE = "datasource"
SCORE = "score"
LABEL = "label"

# Required columns of the two inputs of every count: name and Spark simple type.
ASSOCIATIONS_REQUIRED = [(GENE, "string"), (DISEASE, "string")]
SCORED_ASSOCIATIONS_REQUIRED = [*ASSOCIATIONS_REQUIRED, (DATASOURCE, "string"), (SCORE, "double")]
HIERARCHY_REQUIRED = [(CHILD, "string"), (PARENT, "string")]
# Raw query requests as they are submitted.
QUERY_PAIRS_REQUIRED = [
    (REQUEST, "bigint"),
    (BATCH, "bigint"),
    (SUBMITTED, "timestamp"),
    (PAIR, "array<string>"),
]

# Names of the parquet tables a job reads from a tables folder.
ASSOCIATIONS_TABLE = "associations"
HIERARCHY_TABLE = "disease_hierarchy"
QUERY_PAIRS_TABLE = "query_pairs"
GENE_LABELS_TABLE = "gene_labels"
DISEASE_LABELS_TABLE = "disease_labels"
