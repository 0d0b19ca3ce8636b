"""Identity resolution for contacts that share an email or external ID and would overwrite each other when published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.text import normalize_email, empty_to_null
from ferrybook.operators.components import connected_components
from ferrybook.operators.joins import attach


def build_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster transitively linked contacts, and return each contact's cluster ID, cluster size and survivor flag.

    The survivor is the most recently updated member. Each contact is linked only to the lowest contact ID with
    the same identifier, so the edge count stays linear rather than quadratic even when millions of contacts
    share a placeholder email address.
    """
    match_keys = F.array(
        normalize_email(F.col("email")), empty_to_null(F.col("external_id__c"))
    )
    identifiers = contacts.select(
        "contact_id", F.posexplode(match_keys).alias("kind", "value")
    ).dropna()
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("contact_id").alias("least_id"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = attach(identifiers, shared_identifiers, ["kind", "value"], "inner").select(
        "contact_id", "least_id"
    )
    components = connected_components(edges).toDF("contact_id", "cluster_id")

    members = (
        contacts.select("contact_id", "updated_at")
        .join(components, "contact_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "contact_id"))
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.max(F.struct("updated_at", "contact_id")).alias("newest"),
    )
    return attach(members, clusters, ["cluster_id"]).selectExpr(
        "contact_id",
        "cluster_id",
        "cluster_size",
        "contact_id = newest.contact_id AS survivor",
    )
