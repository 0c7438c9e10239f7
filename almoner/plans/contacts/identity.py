"""Resolve contact identities by clustering records that share email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.arithmetic import money_sum
from almoner.functions.text import ascii_lower
from almoner.operators.components import connected_components
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize


def normalize_email(email: Column) -> Column:
    """Trim and ASCII-lowercase an email address for matching. Return null if it has no ``@``."""
    return F.when(email.contains("@"), ascii_lower(F.trim(email)))


def identity_clusters(contacts: DataFrame) -> DataFrame:
    """Return each contact with its cluster's ID (the minimum contact ID), size and lifetime giving.

    Email addresses are the graph's nodes, and a contact with two addresses is an edge. A widely shared address,
    such as a front desk's, is therefore a single node rather than a quadratic number of edges.
    """
    contact_emails = contacts.select(
        "contact_id",
        "total_gifts",
        normalize_email(F.col("email")).alias("a"),
        normalize_email(F.col("alternate_email")).alias("b"),
    ).withColumn("node", F.coalesce("a", "b"))
    components = connected_components(contact_emails.select("a", "b"))
    contact_components = lookup_join(
        contact_emails, components, "node", spread_by="hash(contact_id)"
    )
    # A contact with no email forms a singleton cluster: its hex ID has no @, so it cannot collide with an address.
    members = materialize(
        contact_components.selectExpr(
            "contact_id",
            "total_gifts",
            "coalesce(component, node, hex(contact_id)) AS cluster",
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min("contact_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        money_sum("total_gifts").alias("cluster_gifts"),
    )
    clustered = lookup_join(
        members, cluster_stats, "cluster", spread_by="hash(contact_id)"
    )
    return clustered.select("contact_id", "cluster_id", "cluster_size", "cluster_gifts")
