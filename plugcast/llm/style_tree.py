"""Main-text extraction with site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The pages of
a host are merged into one tree, stored as a table with one row per node. A node is important if its
content or presentation varies across pages, as measured by entropy. Subtrees that are much less
important than the page's main text are pruned.

Entropy cannot distinguish user comments from an article, and gives no signal for single-page hosts. Link
text therefore gets zero weight, and a subtree has no importance if its markup identifies it as boilerplate
or if it is outside the element that contains the title and the main text.

Each page is parsed once. The tree is built by aggregation, so a host's pages are never collected into a
single task, and pruning runs once per distinct layout.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from plugcast.cluster import materialize
from plugcast.llm.frames import join_lookup, normalize_host, join_aggregate, url_host
from plugcast.llm.html_outline import ARTICLE, FURNITURE, MAIN, SUSPECT, parse_outline
from plugcast.llm.texts import iter_text_batches

_STRUCTURE_FIELDS = {
    "path": pa.int64(),
    "parent": pa.int32(),
    "role": pa.string(),
    "has_headline": pa.bool_(),
    "is_one_of_several": pa.bool_(),
}
_METRIC_FIELDS = {"style": pa.int64(), "chars": pa.int64(), "link_chars": pa.int64()}
_OUTLINE_TYPE = pa.struct(
    {
        "nodes": pa.list_(pa.struct(_STRUCTURE_FIELDS | _METRIC_FIELDS)),
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()})),
    }
)

# The paper's attenuating factor: the more styles a node has, the higher the weight of their entropy.
_ATTENUATION = 0.9
# When selecting the main text, this weight applies once for being inside <article> and once for <main>.
_ARTICLE_MARKUP_WEIGHT = 1000


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Replace ``html`` with its main ``text`` and add ``n_chars``.

    A subtree is pruned if its importance is below ``min_importance`` times that of the main text, so an
    article repeated on every page of a host is retained. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined by a blank line. HTML that is null, has no text or
    is all boilerplate yields an empty string. Pages without a host are treated as one site, and duplicate
    rows count as separate pages.
    """
    passthrough = F.struct("*").withField("html", F.lit("")).alias("page")
    parse_udf = F.arrow_udf(_parse_outlines, from_arrow_type(_OUTLINE_TYPE))
    host = normalize_host(url_host("url"))
    html = F.col("html").cast("string")
    parsed = pages.select(passthrough, parse_udf(host, html).alias("parsed"))
    parsed = materialize(parsed.select("page", "parsed.*"), "outlines")

    layout = F.transform(
        "nodes",
        lambda n: n.dropFields(*_METRIC_FIELDS).withField("filled", n["chars"] > 0),
    )
    layouts = parsed.select(
        F.xxhash64(layout).alias("key"), layout.alias("shape")
    ).dropDuplicates(["key"])
    keep_masks = materialize(
        _prune_layouts(layouts, build_site_style_tree(parsed), min_importance),
        "kept-nodes",
    )

    def build_text_column(lookup_row: Column) -> dict[str, Column]:
        blocks = F.filter("blocks", lambda block: lookup_row["kept"][block["node"]])
        return {"text": F.array_join(blocks["text"], "\n\n")}

    page = (
        F.col("page")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    extracted = join_lookup(parsed, F.xxhash64(layout), keep_masks, build_text_column)
    return extracted.select(page.dropFields("html").alias("page")).select("page.*")


def _parse_outlines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def parse_page(host: str, html: str | None) -> tuple:
        nodes, blocks = parse_outline(host, html)
        return [
            tuple(getattr(node, name) for name in _STRUCTURE_FIELDS | _METRIC_FIELDS)
            for node in nodes
        ], blocks

    for hosts, pages in batches:
        hosts = iter(hosts.to_pylist())
        for html_batch in iter_text_batches(pages):
            yield pa.array(
                [parse_page(next(hosts), html) for html in html_batch], _OUTLINE_TYPE
            )


def build_site_style_tree(parsed: DataFrame) -> DataFrame:
    """Return one row per node ``path`` of each site, with its mean ``chars`` and importance scores.

    ``presentation`` is the entropy of the node's styles across pages, weighted by the number of styles.
    ``content`` is one minus the mean entropy of its text blocks across pages, scaled by its fraction of
    non-link text. The log base is the page count plus one, so a single page needs no special handling.
    Root nodes also have ``site_content``, the content score of the site's node with the most unique text.
    """
    by_style = parsed.selectExpr("nodes[0].path AS root", "inline(nodes)").groupBy(
        "root", "path", "style"
    )
    char_sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
    by_style = by_style.agg(F.count("*").alias("n"), *char_sums)
    style_stats = by_style.groupBy("path").agg(
        F.expr("max(root) AS root"),
        F.expr("sum(n) AS pages"),
        F.expr("ln(sum(n) + 1) AS log_base"),
        F.expr("ln(sum(n)) - sum(n * ln(n)) / sum(n) AS style_entropy"),
        F.expr("count(*) AS styles"),
        F.expr("sum(chars) / sum(n) AS chars"),
        F.expr("least(try_divide(sum(link_chars), sum(chars)), 1) AS link_share"),
    )

    def extract_block_features(block: Column) -> Column:
        path = F.col("nodes")[block["node"]]["path"]
        text = block["text"]
        return F.struct(
            path.alias("path"),
            F.xxhash64(text).alias("block"),
            F.length(text).alias("length"),
        )

    blocks = parsed.select(F.inline(F.transform("blocks", extract_block_features)))
    by_block = blocks.groupBy("path", "block", "length").count()
    # A block that appears unchanged on n pages has an entropy of ln(n).
    block_entropy = F.expr(
        "sum(count * length * ln(count)) / sum(count * length) AS block_entropy"
    )
    tree = style_stats.join(by_block.groupBy("path").agg(block_entropy), "path", "left")
    tree = tree.withColumns(
        {
            "presentation": (1 - F.pow(_ATTENUATION, "styles"))
            * F.expr("style_entropy / log_base"),
            "content": F.expr(
                "(1 - least(block_entropy / log_base, 1)) * (1 - link_share)"
            ),
        }
    )
    site_content = F.expr(
        "max_by(content, struct(pages * chars * content, path)) AS site_content"
    )
    sites = tree.groupBy(F.col("root").alias("path")).agg(site_content)
    return tree.select("path", "chars", "presentation", "content").join(
        sites, "path", "left"
    )


def _prune_layouts(
    layouts: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each layout's ``key`` with ``kept``, a boolean mask of the nodes to keep."""

    def prune_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [prune(nodes.as_py(), min_importance) for nodes in batch],
                pa.list_(pa.bool_()),
            )

    nodes = layouts.select("key", F.posexplode("shape")).select("key", "pos", "col.*")
    nodes = join_aggregate(nodes, tree, ["path"]).drop("path")
    sorted_nodes = F.sort_array(F.collect_list(F.struct(*nodes.drop("key").columns)))
    trees = nodes.groupBy("key").agg(sorted_nodes.alias("nodes"))
    return trees.select(
        "key", F.arrow_udf(prune_batches, "array<boolean>")("nodes").alias("kept")
    )


def prune(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return a mask of the nodes in one layout whose text is kept. Parents must precede their children."""
    parents = [node["parent"] for node in nodes]
    chars = [node["chars"] * node["filled"] for node in nodes]
    weighted_chars = [size * node["content"] for size, node in zip(chars, nodes)]
    priors = _markup_priors(nodes, weighted_chars)
    main_node = max(
        range(len(nodes)),
        key=lambda i: (priors[i] * weighted_chars[i], priors[i] * chars[i]),
    )
    main_path = [main_node]
    while main_path[-1]:
        main_path.append(parents[main_path[-1]])

    def importance(i: int, content: float) -> float:
        return content + nodes[i]["presentation"] * (1 - content)

    # Unless the main node is marked up as an article, the site's content score is a floor for the baseline.
    baseline = max(
        nodes[main_node]["content"],
        nodes[0]["site_content"] if priors[main_node] == 1 else 0,
    )
    threshold = min_importance * baseline
    main_path_nodes = set(main_path)
    is_important = [
        priors[i] > 0 and importance(i, node["content"]) >= threshold
        for i, node in enumerate(nodes)
    ]
    is_title = [
        is_important[i] and node["has_headline"] for i, node in enumerate(nodes)
    ]
    subtree_chars = _subtree_sums(
        parents, [size * (prior > 0) for size, prior in zip(chars, priors)]
    )
    subtree_weights = _subtree_sums(
        parents, [value * (prior > 0) for value, prior in zip(weighted_chars, priors)]
    )
    retained = {_find_article_node(nodes, main_path, _subtree_sums(parents, is_title))}
    for i, parent in enumerate(parents):
        subtree_importance = importance(i, subtree_weights[i] / (subtree_chars[i] or 1))
        if parent in retained and (
            i in main_path_nodes or subtree_importance >= threshold
        ):
            retained.add(i)
    # The title may be outside the article, in a subtree that is otherwise boilerplate.
    title_missing = not any(is_title[i] for i in retained)
    return [
        is_important[i] and (i in retained or (title_missing and is_title[i]))
        for i in range(len(nodes))
    ]


def _find_article_node(
    nodes: list[dict], main_path: list[int], title_counts: list[float]
) -> int:
    """Return the index of the article container on ``main_path``, the path from the main text to the root.

    Prefer the node marked up as the article. Otherwise use the first node that also contains a title and
    is not one of several similar sections, falling back to the root.
    """
    by_markup = (
        i
        for role in (ARTICLE, MAIN)
        for i in reversed(main_path)
        if nodes[i]["role"] == role
    )
    by_title = (
        i for i in main_path if title_counts[i] and not nodes[i]["is_one_of_several"]
    )
    return next(chain(by_markup, by_title), 0)


def _markup_priors(nodes: list[dict], weighted_chars: list[float]) -> list[int]:
    """Return each node's markup-based prior weight: 0 inside boilerplate, greater than 1 inside an article."""
    parents = [node["parent"] for node in nodes]
    subtree_weights = _subtree_sums(parents, weighted_chars)
    main_marker_counts = _subtree_sums(
        parents, [node["has_headline"] or node["role"] == MAIN for node in nodes]
    )
    roles = []
    for i, node in enumerate(nodes):
        wraps_main_text = (
            main_marker_counts[i] and 2 * subtree_weights[i] > subtree_weights[0]
        )
        role = (
            FURNITURE
            if node["role"] == SUSPECT and not wraps_main_text
            else node["role"]
        )
        roles.append(roles[parents[i]] | {role} if i else set())
    return [
        (
            0
            if FURNITURE in lineage
            else _ARTICLE_MARKUP_WEIGHT ** len(lineage & {ARTICLE, MAIN})
        )
        for lineage in roles
    ]


def _subtree_sums(parents: list[int], values: list[float]) -> list[float]:
    sums = list(values)
    for i in range(len(sums) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums
