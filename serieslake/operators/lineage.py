"""Dataset and attribute lineage: one-hop neighbours, closures, impact and cycles.

Edges run upstream (source) to downstream (destination). Multi-hop questions
use a transitive closure with shortest hop counts, computed breadth-first by
joining each round's new pairs with the edges; every round is checkpointed
to cut lineage. Nodes become text keys (JSON of the node struct), so null
fields compare equal, and then numbers, so pairs of nodes are small. Cycles are
found without a table of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root

RESTRICTED = "Access Restricted"


def dataset_lineage(dataset_edges: DataFrame, cat_datasets: DataFrame, dataset: str) -> DataFrame:
    """One-hop sources and products of a dataset, masking restricted or unknown neighbours."""
    sources = dataset_edges.filter(F.col("destination.dataset") == dataset).select(
        F.lit("source").alias("type"), F.col("source.dataset").alias("ds"), F.col("source.catalog").alias("cat")
    )
    produced = dataset_edges.filter(F.col("source.dataset") == dataset).select(
        F.lit("produced").alias("type"), F.col("destination.dataset").alias("ds"), F.col("destination.catalog").alias("cat")
    )
    neighbours = sources.unionByName(produced).distinct()
    known = cat_datasets.groupBy(F.col("identifier").alias("ds"), F.col("catalog").alias("cat")).agg(
        F.max(F.coalesce(F.col("status") == "Restricted", F.lit(False))).alias("_restricted"),
        F.max("title").alias("_title"),
        F.lit(True).alias("_known"),
    )
    j = neighbours.join(known, ["ds", "cat"], "left")
    masked = F.col("_known") & F.col("_restricted")
    return j.select(
        "type",
        F.when(masked, F.lit(RESTRICTED)).otherwise(F.col("ds")).alias("dataset_identifier"),
        F.when(masked | F.col("_known").isNull(), F.lit(RESTRICTED)).otherwise(F.col("_title")).alias("title"),
        F.when(masked, F.lit(RESTRICTED)).otherwise(F.col("cat")).alias("catalog"),
    )


NODE_FIELDS = ["entity_type", "entity_identifier", "attribute_identifier", "data_space"]


class MissingDataSpaceError(ValueError):
    """A dataset attribute needs a data space."""


def attribute_lineage(attribute_edges: DataFrame, entity_type: str, entity_identifier: str, attribute_identifier: str, data_space: str | None = None) -> DataFrame:
    """Distinct upstream source attributes of one target attribute."""
    if entity_type == "Dataset" and data_space is None:
        raise MissingDataSpaceError("data_space is required for a Dataset entity")
    cond = (
        (F.col("target.entity_type") == entity_type)
        & (F.col("target.entity_identifier") == entity_identifier)
        & (F.col("target.attribute_identifier") == attribute_identifier)
    )
    if entity_type == "Dataset":
        cond = cond & (F.col("target.data_space") == data_space)
    return attribute_edges.filter(cond).select(*[F.col(f"source.{f}").alias(f) for f in NODE_FIELDS]).distinct()


def attribute_terms(attribute_specs: DataFrame) -> DataFrame:
    """Business terms per dataset attribute, with the key-data-element flag (true wins over false)."""
    return attribute_specs.groupBy(
        "catalog", "dataset", F.regexp_replace("identifier", r"^\s+|\s+$", "").alias("attribute"), "term"
    ).agg(F.max("is_key_data_element").alias("is_kde"))


# ---------------------------------------------------------------- closure


def _node_key(node: Column) -> Column:
    """A non-null text key of a struct node; null fields stay distinct from any text."""
    return F.to_json(node, {"ignoreNullFields": "false"})


def _numbered(edges: DataFrame, fields: str) -> tuple[DataFrame, DataFrame]:
    """Distinct ``edges`` (src, dst) between node numbers, and the nodes: id and ``n``, the struct that the text key shows."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("key")).distinct().select(F.monotonically_increasing_id().alias("id"), "key").checkpoint()
    from_ids, to_ids = nodes.select(F.col("id").alias("from"), F.col("key").alias("src")), nodes.select(F.col("id").alias("to"), F.col("key").alias("dst"))
    numbered = edges.join(from_ids, "src").join(to_ids, "dst").select(F.col("from").alias("src"), F.col("to").alias("dst")).checkpoint()
    return numbered, nodes.select("id", F.from_json("key", fields).alias("n"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (node, anc, hops) with a directed path anc -> node, at the shortest hop count.

    ``edges`` has distinct (src, dst). Breadth-first, semi-naive: round k joins
    only the pairs first found in round k-1 (the frontier) with the edges and
    keeps the pairs not seen before, so each pair is found once, at its
    shortest hop count, and cycles end the loop because no new pair appears.
    Each round's new pairs are checkpointed; the closure is the union of those
    checkpointed pieces, so its lineage stays one scan per round.
    """
    checkpoint_root(edges.sparkSession)
    frontier = closure = edges.select(F.col("dst").alias("node"), F.col("src").alias("anc"), F.lit(1).alias("hops")).checkpoint()
    hops = 1
    while True:
        hops += 1
        step = frontier.join(edges, frontier["anc"] == edges["dst"]).select(frontier["node"], edges["src"].alias("anc")).distinct()
        new = step.join(closure.select("node", "anc"), ["node", "anc"], "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        if new.isEmpty():
            return closure
        closure = closure.unionByName(new)
        frontier = new


def _between_cycles(edges: DataFrame) -> DataFrame:
    """``edges`` without those that no cycle leads to or that lead to none."""
    left = edges.count()
    while left:
        reached, leading = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = edges.join(reached, "src", "left_semi").join(leading, "dst", "left_semi").select("src", "dst").checkpoint()
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def cycle_components(edges: DataFrame) -> DataFrame:
    """node and component of each node on a cycle of ``edges`` (distinct src and dst); nodes that reach each other share a component.

    Every node takes the least node that reaches it as its colour. The nodes
    of a colour that lead back to the node it is named after are its
    component. The rest goes on without them. No table holds more than a row
    for each node or edge.
    """
    checkpoint_root(edges.sparkSession)
    loops = edges.where("src = dst").select(F.col("src").alias("node"))
    edges = _between_cycles(edges)
    found = edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    while not edges.isEmpty():
        colours = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("colour", F.col("node")).checkpoint()
        new = colours
        while not new.isEmpty():
            passed = new.join(edges, new["node"] == edges["src"]).groupBy(edges["dst"].alias("node")).agg(F.min("colour").alias("lower"))
            new = passed.join(colours, "node").where("lower < colour").select("node", F.col("lower").alias("colour")).checkpoint()
            colours = colours.unionByName(new).groupBy("node").agg(F.min("colour").alias("colour")).checkpoint()
        ends = edges.join(colours.select(F.col("node").alias("src"), F.col("colour").alias("from")), "src").join(colours.select(F.col("node").alias("dst"), "colour"), "dst")
        back = ends.where("from = colour").select(F.col("dst").alias("src"), F.col("src").alias("dst")).checkpoint()
        members = _spread(colours.where("node = colour").select("node", F.col("colour").alias("value")), back).withColumnRenamed("value", "component")
        found = found.unionByName(members)
        gone = members.select("node")
        edges = edges.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst")
        edges = _between_cycles(edges.checkpoint())
    several = found.groupBy("component").count().where("count > 1").select("component")
    return found.join(several, "component", "left_semi").unionByName(found.join(loops, "node", "left_semi")).distinct()


def _dataset_edges(dataset_edges: DataFrame) -> DataFrame:
    return dataset_edges.select(
        _node_key(F.struct(F.col("source.dataset").alias("dataset"), F.col("source.catalog").alias("catalog"))).alias("src"),
        _node_key(F.struct(F.col("destination.dataset").alias("dataset"), F.col("destination.catalog").alias("catalog"))).alias("dst"),
    )


_DS_NODE = "dataset string, catalog string"


def _named_closure(edges: DataFrame, fields: str) -> DataFrame:
    """The closure of edges between text keys, with node structs ``n`` and ``a`` (the ancestor) and hops."""
    numbered, nodes = _numbered(edges, fields)
    c = transitive_closure(numbered).join(nodes.select(F.col("id").alias("node"), "n"), "node")
    return c.join(nodes.select(F.col("id").alias("anc"), F.col("n").alias("a")), "anc").select("n", "a", F.col("hops").cast("int").alias("hops"))


def lineage_closure(dataset_edges: DataFrame) -> DataFrame:
    """Every upstream ancestor of every dataset node at any depth, with the shortest hop count."""
    c = _named_closure(_dataset_edges(dataset_edges), _DS_NODE)
    return c.select("n.dataset", "n.catalog", F.col("a.dataset").alias("ancestor_dataset"), F.col("a.catalog").alias("ancestor_catalog"), "hops")


def lineage_impact(dataset_edges: DataFrame) -> DataFrame:
    """Per node with outgoing edges: distinct downstream nodes at any depth and the depth of that reach."""
    numbered, nodes = _numbered(_dataset_edges(dataset_edges), _DS_NODE)
    others = F.col("node") != F.col("anc")
    agg = transitive_closure(numbered).groupBy(F.col("anc").alias("id")).agg(
        F.count(F.when(others, F.col("node"))).alias("descendants"),
        F.coalesce(F.max(F.when(others, F.col("hops"))), F.lit(0)).cast("int").alias("depth"),
    )
    return agg.join(nodes, "id").select("n.dataset", "n.catalog", "descendants", "depth")


def lineage_cycles(dataset_edges: DataFrame) -> DataFrame:
    """Nodes on cycles with their strongly connected component, named by its smallest node."""
    numbered, nodes = _numbered(_dataset_edges(dataset_edges), _DS_NODE)
    members = cycle_components(numbered).join(nodes.withColumnRenamed("id", "node"), "node").select("component", "n").checkpoint()
    named = members.groupBy("component").agg(F.min("n").alias("least"), F.count("*").alias("size"))
    return members.join(named, "component").select(
        "n.dataset",
        "n.catalog",
        F.col("least.dataset").alias("component_dataset"),
        F.col("least.catalog").alias("component_catalog"),
        F.col("size").cast("long").alias("size"),
    )


def outdated_datasets(dataset_edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Datasets published before something upstream of them, at any depth, with the most recently published upstream one.

    ``latest`` is as members_latest returns it. Each node keeps only the newest
    publication above it (ties to the least dataset, then catalog), and passes
    it on when it changes. So there is one row per node and no table of all
    pairs, and cycles end. Unpublished nodes give no row but pass on.
    """
    checkpoint_root(dataset_edges.sparkSession)
    edges = _dataset_edges(dataset_edges).where("src <> dst").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("n", F.from_json("node", _DS_NODE))
    nodes = nodes.select("node", F.col("n.dataset").alias("dataset"), F.col("n.catalog").alias("catalog"))
    # the least of these is the newest publication
    newest = F.struct((-F.unix_micros("created_date")).alias("age"), "dataset", "catalog", F.col("created_date").alias("published"))
    published = nodes.join(latest, ["dataset", "catalog"]).select("node", newest.alias("own")).checkpoint()
    above = None
    new = published.select("node", F.col("own").alias("top"))
    while True:
        found = new.join(edges, new["node"] == edges["src"]).groupBy(F.col("dst").alias("node")).agg(F.min("top").alias("top"))
        if above is not None:
            known = above.select("node", F.col("top").alias("old"))
            found = found.join(known, "node", "left").where("old IS NULL OR top < old").drop("old")
        new = found.checkpoint()
        if new.isEmpty():
            break
        above = new if above is None else above.unionByName(new).groupBy("node").agg(F.min("top").alias("top")).checkpoint()
    late = published.join(new if above is None else above, "node").where("top.published > own.published")
    return late.select(
        "own.dataset",
        "own.catalog",
        "own.published",
        F.col("top.dataset").alias("upstream_dataset"),
        F.col("top.catalog").alias("upstream_catalog"),
        F.col("top.published").alias("upstream_published"),
    )


_ATTR_NODE = "entity_type string, entity_identifier string, attribute_identifier string, data_space string"


def attribute_lineage_closure(attribute_edges: DataFrame) -> DataFrame:
    """Every upstream source attribute of every attribute at any depth, with the shortest hop count."""
    edges = attribute_edges.select(_node_key(F.col("source")).alias("src"), _node_key(F.col("target")).alias("dst"))
    c = _named_closure(edges, _ATTR_NODE)
    return c.select(*[F.col(f"n.{f}") for f in NODE_FIELDS], *[F.col(f"a.{f}").alias(f"source_{f}") for f in NODE_FIELDS], "hops")


def _spread(start: DataFrame, edges: DataFrame) -> DataFrame:
    """``start`` (node, value) and every (node, value) that follows by passing values along ``edges`` (src, dst).

    Each round passes on only what the last one found first, so cycles end
    it. Every round is checkpointed. The joins are shuffled: a broadcast would
    send all edges through the driver again in every round.
    """
    found = new = start.select("node", "value").distinct().checkpoint()
    while not new.isEmpty():
        passed = new.join(edges.hint("merge"), new["node"] == edges["src"]).select(edges["dst"].alias("node"), "value").distinct()
        new = passed.join(found.hint("merge"), ["node", "value"], "left_anti").checkpoint()
        found = found.unionByName(new)
    return found


def report_source_trace(attribute_edges: DataFrame, attribute_specs: DataFrame) -> DataFrame:
    """Every report attribute with the original dataset attributes that it is built from, their terms and is_kde.

    Origins are dataset attributes without upstream attributes other than
    themselves. Only they are passed down the graph, and only over attributes
    that lead to a report, so no table of all pairs arises and cycles end.
    """
    edges = attribute_edges.select(_node_key(F.col("source")).alias("src"), _node_key(F.col("target")).alias("dst"))
    edges, nodes = _numbered(edges.where("src <> dst"), _ATTR_NODE)
    reports, datasets = (nodes.where(F.col("n.entity_type") == kind) for kind in ("Report", "Dataset"))
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    leading = _spread(reports.select(F.col("id").alias("node"), F.lit(1).alias("value")), backwards).select(F.col("node").alias("dst"))
    useful = edges.join(leading, "dst", "left_semi").checkpoint()
    origins = useful.join(datasets.select(F.col("id").alias("src")), "src", "left_semi").join(edges.select(F.col("dst").alias("src")), "src", "left_anti")
    reached = _spread(origins.select(F.col("src").alias("node"), F.col("src").alias("value")), useful)
    ends = reached.join(reports.withColumnRenamed("id", "node"), "node").join(datasets.select(F.col("id").alias("value"), F.col("n").alias("o")), "value")
    found = ends.select(
        F.col("n.entity_identifier").alias("report"),
        F.col("n.attribute_identifier").alias("report_attribute"),
        F.col("o.entity_identifier").alias("dataset"),
        F.col("o.attribute_identifier").alias("attribute"),
        F.col("o.data_space").alias("data_space"),
    ).distinct()
    terms = attribute_terms(attribute_specs).groupBy("dataset", "attribute")
    terms = terms.agg(F.sort_array(F.collect_set("term")).alias("terms"), F.max("is_kde").alias("is_kde"))
    named = found.join(terms, ["dataset", "attribute"], "left")
    return named.select(
        "report",
        "report_attribute",
        "dataset",
        "attribute",
        "data_space",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("is_kde", F.lit(False)).alias("is_kde"),
    )
