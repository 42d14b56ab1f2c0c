"""Connected components by randomized contraction, for graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime.scratch import ScratchTable, discard


def connected_components(edges_df: DataFrame) -> ScratchTable:
    """Return `(node, component)` for each non-isolated node in `edges_df (a, b)`. A component's id is one of its nodes.

    In each iteration, every node selects the lowest-hash node among itself and its neighbors as its leader, and nodes
    with the same leader are merged. Reseeding the hash eliminates a constant fraction of the nodes per iteration, so
    even a long chain converges in a logarithmic number of iterations (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = _materialize_edges(edges_df)
    leader_tables = [_select_leaders(edges.rows, seed=0)]
    while (
        contracted := _materialize_edges(_contract_edges(edges.rows, leader_tables[-1]))
    ).n_rows:
        discard(edges)
        edges = contracted
        leader_tables.append(_select_leaders(edges.rows, seed=len(leader_tables)))
    resolved_df = leader_tables[-1].rows
    for leaders in reversed(leader_tables[:-1]):
        final_leaders_df = resolved_df.selectExpr("node AS leader", "leader AS final")
        resolved_df = leaders.rows.join(final_leaders_df, "leader", "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    components = ScratchTable(resolved_df.withColumnRenamed("leader", "component"))
    discard(edges, contracted, *leader_tables)
    return components


def _materialize_edges(edges_df: DataFrame) -> ScratchTable:
    return ScratchTable(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> ScratchTable:
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
    )
    return ScratchTable(
        candidates_df.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        )
    )


def _contract_edges(edges_df: DataFrame, leaders: ScratchTable) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = edges_df.join(
            leaders.rows.selectExpr(
                f"node AS {endpoint}", f"leader AS {endpoint}_leader"
            ),
            endpoint,
        )
    return edges_df.selectExpr("a_leader AS a", "b_leader AS b")
