"""Identity linkage: connected clusters of clinical (mrn) and billing (pat_id) patient ids.

The graph is bipartite: an edge joins an mrn and a pat_id that share an encounter. Each
cluster is named by its smallest mrn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicframe.operators.components import connected_components


def identity_edges(appointments: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct (mrn, pat_id) pairs that share an encounter."""
    a = appointments.filter(F.col("mrn").isNotNull()).select(F.col("csn").alias("enc"), "mrn")
    c = charges.filter(F.col("pat_id").isNotNull()).select(F.col("pat_enc_csn_id").alias("enc"), "pat_id")
    return a.join(c, "enc").select("mrn", "pat_id").distinct()


def connected_clusters(edges: DataFrame) -> DataFrame:
    """Each node of the (mrn, pat_id) graph with its cluster's smallest mrn and size."""
    # The first letter keeps the two kinds of id apart and puts every mrn before every pat_id.
    found = connected_components(edges.select(F.concat(F.lit("m"), "mrn").alias("a"), F.concat(F.lit("p"), "pat_id").alias("b")), "a", "b")
    nodes = found.select(
        F.when(F.col("node").startswith("m"), "mrn").otherwise("pat_id").alias("id_type"),
        F.expr("substring(node, 2)").alias("id_value"), F.expr("substring(component, 2)").alias("cluster_id"))
    sizes = nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return nodes.join(sizes, "cluster_id").select("id_type", "id_value", "cluster_id", "cluster_size")


def patient_identity_linkage(appointments: DataFrame, charges: DataFrame) -> DataFrame:
    """Clusters of mrn and pat_id values linked through shared encounters, labelled by their smallest mrn."""
    return connected_clusters(identity_edges(appointments, charges))
