"""Physical-asset identities: connected components of the element-serial graph.

Per tenant, network elements and serial numbers are nodes; every hardware
or contract row naming both adds an edge.  Elements and serials linked
directly or through each other form one identity, labelled by its
smallest element id.

The components come from min-label propagation over the bipartite edge
table: each round gives every serial the smallest label of its elements
and every element the smallest label of its serials, then lets every
element take the label of the element its label names (pointer jumping,
so a long chain needs logarithmically many rounds).  Minima are grouped with
partial aggregation before each shuffle, so no component is gathered in one
task.

A serial shared by many elements, or the label of a large component, is a
hot join key.  Every lookup side with such keys is therefore written as a
table before it is joined: both inputs of the join then come straight from a
shuffle, and adaptive execution can split the hot partitions.  The tables
lie in the shared checkpoint folder, where a lost executor re-reads the last
step instead of recomputing all of them; a step's table is dropped when the
next one has replaced it.  Labels only shrink, so the loop ends when a round
changes none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetrecon.plans.bridge import candidate_pairs
from fleetrecon.session import materialize, remove_table, write_table
from fleetrecon.sources.tables import Feeds


def identity_edges(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Distinct (customerId, neInstanceId, serialNumber) links with both ids present."""
    return (candidate_pairs(hardware, coverage)
            .select("customerId", "neInstanceId", "serialNumber").distinct())


def element_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final (element labels, serial labels) of the bipartite graph in ``edges``."""
    spark = edges.sparkSession
    edges = materialize(edges, "identity-edges")
    labels = (edges.select("customerId", "neInstanceId").distinct()
              .withColumn("label", F.col("neInstanceId")))
    serials = write_table(edges.groupBy("customerId", "serialNumber")
                          .agg(F.min("neInstanceId").alias("label")), "identity-serials")
    previous = None
    while True:
        reached = (edges.join(spark.read.parquet(serials), ["customerId", "serialNumber"])
                   .groupBy("customerId", "neInstanceId")
                   .agg(F.min("label").alias("reached")))
        step_path = write_table(
            labels.join(reached, ["customerId", "neInstanceId"])
            .select("customerId", "neInstanceId", "label",
                    F.least("label", "reached").alias("step")), "identity-steps")
        stepped = spark.read.parquet(step_path)
        # pointer jumping: a label names an element of the same component, so
        # taking that element's label too halves long chains every round
        via = stepped.select("customerId", F.col("neInstanceId").alias("step"),
                             F.col("step").alias("jump"))
        jumped = (stepped.join(via, ["customerId", "step"])
                  .select("customerId", "neInstanceId", "label",
                          F.least("step", "jump").alias("new_label")))
        # the job that writes a round's labels also counts the labels it changed
        round_stats = Observation("identity_round")
        path = write_table(
            jumped.observe(round_stats,
                           F.count_if(F.col("new_label") < F.col("label")).alias("changed"))
            .select("customerId", "neInstanceId", F.col("new_label").alias("label")),
            "identity-labels")
        labels = spark.read.parquet(path)
        # tables of earlier steps were written by this run and are no longer read
        remove_table(spark, step_path)
        if previous is not None:
            remove_table(spark, previous)
        previous = path
        if round_stats.get["changed"] == 0:  # so the serials' labels are final too
            return labels, spark.read.parquet(serials)
        remove_table(spark, serials)
        serials = write_table(edges.join(labels, ["customerId", "neInstanceId"])
                              .groupBy("customerId", "serialNumber")
                              .agg(F.min("label").alias("label")), "identity-serials")


def identity_components_of(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per (tenant, element): its component id and the component's element and serial counts."""
    labels, serial_labels = element_components(identity_edges(hardware, coverage))
    counted = (labels.select("customerId", "label", F.lit(1).alias("element"), F.lit(0).alias("serial"))
               .unionByName(serial_labels.select("customerId", "label", F.lit(0).alias("element"),
                                                 F.lit(1).alias("serial"))))
    sizes = materialize(counted.groupBy("customerId", "label").agg(
        F.sum("element").alias("elements"), F.sum("serial").alias("serials")), "identity-sizes")
    return (labels.join(sizes, ["customerId", "label"])
            .select("customerId", "neInstanceId", F.col("label").alias("component_id"),
                    "elements", "serials"))


# --- registered queries ----------------------------------------------------

def asset_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Group linked devices and serials into physical-asset identities."""
    f = Feeds(spark, base)
    return identity_components_of(f.hardware, f.coverage)


# --- reference SQL (DuckDB) ------------------------------------------------

ASSET_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT customerId, neInstanceId AS ne, serialNumber AS sn FROM (
    SELECT customerId, neInstanceId, serialNumber FROM hardware
    WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL
    UNION ALL
    SELECT customerId, neInstanceId, serialNumber FROM coverage
    WHERE neInstanceId IS NOT NULL AND serialNumber IS NOT NULL)),
adj AS (
  SELECT DISTINCT x.customerId, x.ne AS a, y.ne AS b
  FROM e x JOIN e y ON x.customerId = y.customerId AND x.sn = y.sn),
reach(customerId, a, b) AS (
  SELECT customerId, a, b FROM adj
  UNION
  SELECT r.customerId, r.a, adj.b FROM reach r
  JOIN adj ON r.customerId = adj.customerId AND r.b = adj.a),
comp AS (SELECT customerId, a AS ne, min(b) AS component_id FROM reach GROUP BY customerId, a),
sizes AS (
  SELECT c.customerId, c.component_id, count(DISTINCT c.ne) AS elements,
         count(DISTINCT e.sn) AS serials
  FROM comp c JOIN e ON c.customerId = e.customerId AND c.ne = e.ne
  GROUP BY c.customerId, c.component_id)
SELECT c.customerId, c.ne AS neInstanceId, c.component_id, s.elements, s.serials
FROM comp c JOIN sizes s ON c.customerId = s.customerId AND c.component_id = s.component_id
"""
