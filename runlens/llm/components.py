"""Connected components by randomised contraction (Bögeholz, Brand and Todor).

Each iteration maps every node to the minimum of itself and its neighbours, under a different ordering each time,
and contracts the edges accordingly. The graph shrinks by a constant factor on average, even if it is a single path.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.salting import join_lookup_table
from runlens.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a staged table of ``node`` and ``component`` for the endpoints ``a`` and ``b`` of ``edges``.

    Nodes are non-null bigints. A component's id is one of its nodes. Each iteration is written to shared
    storage, so query plans stay short and a lost executor costs at most one iteration.
    """
    rng, mappings = random.Random(0), []
    edges, mask = stage(edges), 0
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        representative = F.expr(
            f"least(a ^ {mask}L, min(b ^ {mask}L)) ^ {mask}L AS component"
        )
        mapping = stage(
            symmetric_edges.groupBy("a")
            .agg(representative)
            .withColumnRenamed("a", "node")
        )
        mappings.append(mapping)
        edges = stage(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break
        mask = rng.getrandbits(63)

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(relabel_components(mapping, components))
    return components


def relabel_components(
    df: DataFrame, components: DataFrame, id_column: str = "node"
) -> DataFrame:
    """Remap each row's ``component`` by looking it up as a node in ``components``. Unmatched rows are unchanged."""
    mapping = components.select("node", "component").toDF("component", "merged")
    joined = join_lookup_table(df, mapping, ["component"], id_column, "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        *df.columns
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    with_new_a = join_lookup_table(edges, mapping.toDF("a", "new_a"), ["a"], "b")
    remapped = join_lookup_table(
        with_new_a, mapping.toDF("b", "new_b"), ["b"], "a"
    ).filter("new_a != new_b")
    return remapped.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
