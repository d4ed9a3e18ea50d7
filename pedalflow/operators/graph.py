"""Graph algorithms over the station network, as iterative DataFrame jobs.

Every algorithm first collapses the rides to the route graph (one row per
directed station pair with its ride count), which is bounded by the number of
station pairs however many rides there are. Each iteration is a join of the
vertex state with the routes plus an aggregation; the vertex state is written
to the shared checkpoint folder every round so plans stay short and a lost
executor recomputes one round at most. Loops end on convergence, checked
with a one-row aggregate.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.tables import reliable_checkpoint, stored


def route_graph(edges: DataFrame) -> DataFrame:
    """Directed routes with their edge counts: ``src, dst, w``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def all_vertices(stations: DataFrame, edges: DataFrame) -> DataFrame:
    """Station ids plus every edge endpoint, as ``id``."""
    ids = stations.select(F.col("station_id").alias("id"))
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.unionByName(ends).where(F.col("id").isNotNull()).distinct()


def undirected_pairs(routes: DataFrame) -> DataFrame:
    """Each adjacent pair of different vertices once in each direction: ``src, dst``."""
    fwd = routes.where(F.col("src") != F.col("dst")).select("src", "dst")
    return fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def pagerank(
    vertices: DataFrame,
    routes: DataFrame,
    *,
    damping: float = 0.85,
    tol: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly: ``id, pagerank``.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + sum_{out(u)=0} r(u)/N),
    iterated from the uniform vector until the L1 change is below ``tol``.
    Each round is one checkpointed join-aggregate plus one one-row aggregate
    that yields both the change and the next round's dangling mass.
    """
    n = vertices.count()
    out = routes.groupBy("src").agg(F.sum("w").alias("_out"))
    links = reliable_checkpoint(
        routes.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("_p"))
    )
    flagged = reliable_checkpoint(
        vertices.join(out.select(F.col("src").alias("id"), F.lit(False).alias("_d")), "id", "left").select(
            "id", F.coalesce("_d", F.lit(True)).alias("_dangling")
        )
    )
    ranks = reliable_checkpoint(flagged.withColumn("pagerank", F.lit(1.0 / n)))
    dangling = flagged.agg(F.sum(F.col("_dangling").cast("double"))).first()[0] / n
    while True:
        contrib = (
            links.join(ranks.select(F.col("id").alias("src"), "pagerank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("_p") * F.col("pagerank")).alias("_c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "id", "left").select(
            "id",
            "_dangling",
            (F.lit(base) + damping * F.coalesce("_c", F.lit(0.0))).alias("pagerank"),
            F.col("pagerank").alias("_old"),
        )
        # Checkpoint every round: the next round reads the ranks twice, so an
        # untruncated plan would double in size each round.
        new = reliable_checkpoint(new)
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("pagerank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("pagerank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            break
    return ranks.select("id", "pagerank")


def _min_label_propagation(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Repeat label(v) = min(label(v), label(u) for links u -> v) until stable."""
    while True:
        incoming = (
            links.join(labels, links["src"] == labels["id"])
            .groupBy(links["dst"].alias("id"))
            .agg(F.min("label").alias("_in"))
        )
        new = reliable_checkpoint(
            labels.join(incoming, "id", "left").select(
                "id", F.least("label", F.coalesce("_in", F.col("label"))).alias("label"), F.col("label").alias("_old")
            )
        )
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            return labels


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest id that each linked vertex can reach, ignoring directions: ``id, component``.

    ``links`` has ``src, dst``; vertices without a link to another are left
    out. Alternates two steps: every vertex ties its greater neighbours to its
    smallest one, then its smaller neighbours. Paths shorten by a factor each
    time, so a long chain takes few rounds. It ends when every vertex is tied
    to one other and that one to none. No step gathers a vertex's neighbours in
    one place.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("src").agg(F.min("dst").alias("least"))

    pairs = reliable_checkpoint(
        links.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    while True:
        roles = pairs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("to")), F.struct(F.col("dst").alias("id"), F.col("dst").alias("to")))).alias("r"))
        unsettled = roles.groupBy("r.id").agg(F.min("r.to").alias("low"), F.max("r.to").alias("high")).where("low < high")
        if unsettled.isEmpty():
            return pairs.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
                pairs.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            )
        both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        greater = both.join(smallest(both), "src").where(F.col("dst") > F.col("src"))
        tied = reliable_checkpoint(greater.select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")))
        least = smallest(tied)
        smaller = tied.join(least, "src").where(F.col("dst") != F.col("least"))
        pairs = reliable_checkpoint(
            smaller.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(least.select("src", F.col("least").alias("dst")))
            .distinct()
        )


def connected_components(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest id: ``id, component``."""
    return vertices.join(component_labels(routes), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def strongly_connected_components(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Strongly connected components labelled by their smallest id.

    Forward-backward colouring: colour every remaining vertex with the
    smallest id that reaches it; each vertex whose colour is its own id is a
    root, and the vertices of its colour that reach it backwards form its
    component, whose smallest id is the root. Found components are removed and
    the rounds repeat on what is left.
    """
    links = reliable_checkpoint(routes.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    remaining = reliable_checkpoint(vertices.select("id"))
    found = []
    while not found or not remaining.isEmpty():
        inner = links.join(remaining.select(F.col("id").alias("src")), "src", "left_semi").join(
            remaining.select(F.col("id").alias("dst")), "dst", "left_semi"
        )
        colour = _min_label_propagation(
            reliable_checkpoint(remaining.select("id", F.col("id").alias("label"))), inner
        )
        # Backwards from each root, staying inside the root's colour.
        coloured = inner.join(colour.select(F.col("id").alias("src"), F.col("label").alias("_cs")), "src").join(
            colour.select(F.col("id").alias("dst"), F.col("label").alias("_cd")), "dst"
        ).where(F.col("_cs") == F.col("_cd")).select("src", "dst", F.col("_cs").alias("label"))
        reached = reliable_checkpoint(colour.where(F.col("id") == F.col("label")))
        frontier = reached
        while True:
            step = (
                coloured.join(frontier.select(F.col("id").alias("dst"), "label"), ["dst", "label"])
                .select(F.col("src").alias("id"), "label")
                .distinct()
                .join(reached, ["id", "label"], "left_anti")
            )
            step = reliable_checkpoint(step)
            if step.isEmpty():
                break
            reached = reliable_checkpoint(reached.unionByName(step))
            frontier = step
        found.append(reached.select("id", F.col("label").alias("component")))
        remaining = reliable_checkpoint(remaining.join(reached.select("id"), "id", "left_anti"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def bfs_hops(routes: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable vertex: ``id, hops``."""
    spark = routes.sparkSession
    links = reliable_checkpoint(routes.select("src", "dst").distinct())
    visited = reliable_checkpoint(spark.createDataFrame([(source, 0)], "id string, hops int"))
    frontier = visited
    for level in count(1):
        step = (
            links.join(frontier, links["src"] == frontier["id"], "left_semi")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
            .withColumn("hops", F.lit(level))
        )
        step = reliable_checkpoint(step)
        if step.isEmpty():
            return visited
        visited = reliable_checkpoint(visited.unionByName(step))
        frontier = step


def triangle_counts(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph: ``id, triangles``.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one, so every vertex has O(sqrt(m)) out-neighbours and each triangle is
    found once, at its lowest vertex, by closing the wedges of out-neighbour
    pairs (the standard degree-ordered method of Schank and of Suri and
    Vassilvitskii). Bounded out-degree keeps a hub station from producing a
    quadratic number of wedges.
    """
    pairs = undirected_pairs(routes)
    degree = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    ranked = pairs.join(degree.select(F.col("id").alias("src"), F.struct("d", "id").alias("_rs")), "src").join(
        degree.select(F.col("id").alias("dst"), F.struct("d", "id").alias("_rd")), "dst"
    )
    oriented = reliable_checkpoint(
        ranked.where(F.col("_rs") < F.col("_rd")).select("src", "dst", "_rs", "_rd")
    )
    a = oriented.select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("_rd").alias("_rv"))
    b = oriented.select(F.col("src").alias("u"), F.col("dst").alias("w"), F.col("_rd").alias("_rw"))
    wedges = a.join(b, "u").where(F.col("_rv") < F.col("_rw"))
    closing = oriented.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    tri = wedges.join(closing, ["v", "w"], "left_semi").select("u", "v", "w")
    per_vertex = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return vertices.join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def label_propagation(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Communities by weighted label propagation: ``id, community``.

    Every vertex starts in its own community. In each round about half of the
    vertices, chosen by a hash, may take the label that carries the most rides
    among their neighbours (both directions, self-loops ignored); on ties they
    keep their own or take the smallest. With the others standing still, pairs
    don't swap labels for ever. It ends when no vertex would change. Isolated
    vertices keep their own label.
    """
    fwd = routes.where(F.col("src") != F.col("dst"))
    both = fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    links = reliable_checkpoint(both.groupBy("src", "dst").agg(F.sum("w").alias("w")))
    labels = stored(vertices.select("id", F.col("id").alias("label")))
    for turn in count():
        votes = (
            links.join(labels.rows.select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"), "label")
            .agg(F.sum("w").alias("votes"))
            .join(labels.rows.select("id", F.col("label").alias("own")), "id")
        )
        order = F.struct((-F.col("votes")).alias("votes"), (F.col("label") != F.col("own")).alias("other"), "label")
        best = votes.groupBy("id").agg(F.min(order)["label"].alias("best"))
        wanted = stored(labels.rows.join(best, "id", "left").select("id", "label", F.coalesce("best", "label").alias("best")))
        if wanted.rows.where("best != label").isEmpty():
            return wanted.rows.select("id", F.col("label").alias("community"))
        may = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
        before, labels = labels, stored(wanted.rows.select("id", F.when(may, F.col("best")).otherwise(F.col("label")).alias("label")))
        before.delete()
        wanted.delete()
