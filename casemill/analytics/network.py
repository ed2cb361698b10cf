"""Co-reporting graph of known substances, with edges weighted by shared serious report count."""

from pyspark.sql import DataFrame

from casemill.analytics.co_reporting import co_reported_substances
from casemill.analytics.relations import count_by
from casemill.operators import graph
from casemill.operators.components import connected_components
from casemill.runtime import stored
from casemill.schemas import StarSchema


def _edges(star: StarSchema) -> DataFrame:
    return co_reported_substances(star, known_only=True).toDF("src", "dst", "weight")


def co_report_components(star: StarSchema) -> DataFrame:
    """Return each substance's connected component and degree (``partners``)."""
    edges = stored(_edges(star))
    degrees = count_by(graph.symmetrize_edges(edges), ["node"], "partners")
    components = connected_components(edges).join(degrees, "node")
    return components.withColumnRenamed("node", "active_substance")


def substance_centrality(star: StarSchema) -> DataFrame:
    """Return each substance's weighted degree and weighted PageRank; scores sum to 1."""
    return graph.page_rank(_edges(star)).withColumnRenamed("node", "active_substance")


def co_report_communities(star: StarSchema) -> DataFrame:
    """Detect communities of substances co-reported more often than their volumes would predict."""
    return graph.communities(_edges(star)).withColumnRenamed("node", "active_substance")
