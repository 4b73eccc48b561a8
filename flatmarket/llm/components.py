"""Connected components via large-star/small-star (Kiveris et al., 2014), made partition-aware (Park et al., 2016).

Nodes are hash-partitioned. Each partition runs a local union-find and emits one edge per component to a root in
another partition. Even a component with a third of all nodes causes no skew, and the edge count never increases.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from flatmarket import limits
from flatmarket.llm.kernels import graphs
from flatmarket.scratch import IterationCheckpointer

EDGE_SCHEMA = "child long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, given edges with ``parent`` < ``child``.

    The smallest node of each component is omitted from the result.
    """
    spark = edges.sparkSession
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / limits.TASK_ROWS.of(spark)),
    )
    child_partition, parent_partition = (
        pmod(xxhash64(c), lit(n_partitions)) for c in ("child", "parent")
    )

    while True:
        replicated_df = edges.withColumn(
            "home", explode(array_distinct(array(child_partition, parent_partition)))
        )
        replicated_df = replicated_df.withColumn(
            "own_parent", col("home") == parent_partition
        )
        large_star_df = replicated_df.groupBy("home").applyInArrow(
            graphs.large_star, EDGE_SCHEMA
        )
        edges = checkpointer.advance(
            large_star_df.groupBy(child_partition.alias("home")).applyInArrow(
                graphs.small_star, EDGE_SCHEMA
            )
        )
        if _has_converged(edges, child_partition != parent_partition):
            break
    components_df = edges.groupBy(child_partition.alias("home")).applyInArrow(
        graphs.to_roots, EDGE_SCHEMA
    )
    return components_df.toDF("node", "component")


def _has_converged(edges: DataFrame, is_cross_partition: Column) -> bool:
    """Check that roots can be resolved locally: each child has one parent, and cross-partition edges point to roots."""
    children_df = edges.select(
        col("child").alias("node"), lit(1).alias("up"), lit(0).alias("visited")
    )
    parents_df = edges.filter(is_cross_partition).select("parent", lit(0), lit(1))
    role_counts_df = (
        children_df.union(parents_df)
        .groupBy("node")
        .agg((F.sum("up") + F.max("visited")).alias("roles"))
    )
    return role_counts_df.filter(col("roles") > 1).count() == 0
