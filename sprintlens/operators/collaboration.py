"""Connected circles of people who log time on the same tickets.

No pair of people is ever materialised: each ticket links its people to the one with
the smallest name, so a ticket with a hundred contributors is a hundred links, not ten
thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.components import connected
from sprintlens.plans.dataset import ReportData


def person_ticket_edges(data: ReportData) -> DataFrame:
    """Distinct (person, ticket) edges; a ticket is a key within one upload."""
    return (
        data.worklogs.where(F.col("user_name").isNotNull())
        .select("user_name", F.struct("upload_id", "issue_key").alias("ticket"))
        .distinct()
    )


def connected_people(edges: DataFrame) -> DataFrame:
    """(user_name, component): component is the smallest name in the person's circle."""
    first = edges.groupBy("ticket").agg(F.min("user_name").alias("first"))
    components = connected(edges.join(first, "ticket").select("user_name", "first"))
    return components.withColumnRenamed("node", "user_name")


def collaboration_components(data: ReportData) -> DataFrame:
    """One row per person: their component (smallest member name) and its size."""
    labels = connected_people(person_ticket_edges(data))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("user_name", "component", "size")
