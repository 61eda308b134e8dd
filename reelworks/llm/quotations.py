"""Convert threads with quoted replies into clean chats, using only DataFrame operations.

A line's quote level is its number of leading ``>`` markers. The lines and sentences of each level are normalized to
lowercase letters and digits and hashed, so a quote still matches after being shortened or rewrapped. The hashes are
joined to the earlier messages in the conversation that contain them. This produces a reply tree, which is sorted in
depth-first order.

Only short conversations have their edges collected into a single row. Longer ones are ordered by pointer doubling, so
there is no limit on conversation length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.corpus import text_or_empty
from reelworks.operators.relational import (
    with_exclusive_prefix_sum,
    union_all,
    semi_join,
)
from reelworks.sources.scratch import materialize, materialize_with_metrics, release

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
MESSAGES_PER_PART = 128
MAX_COLLECTED_MESSAGES = 512
# Number of most recent sources searched per passage in the first pass. Each later pass multiplies the depth by this.
INITIAL_SEARCH_DEPTH = 8
QUOTE_LEVEL_KEYS = ["id", "level"]

# Each of these patterns includes the preceding newline.
CODE_BLOCK_PATTERN = r"\n```(?s:.*?)(?:\n```|\z)"
QUOTE_PATTERN = r"(?:\n[ \t]*>[^\n]*)++"
ATTRIBUTION_PATTERN = r"\n(?=[^\n]*+\n++[ \t]*>)[^\n]*\bwrote:[ \t]*\n*(?=\n)"

QUOTE_PREFIX_PATTERN = r"^[> \t]*"
IGNORED_CHARS_PATTERN = r"[^\p{L}\p{M}\p{N}.\n]+"


def link_replies(messages: DataFrame) -> DataFrame:
    """Link messages (``conv_id``, ``turn``, ``role``, ``text``) to the messages they quote, and strip the quotes.

    Returns these columns, with quotes and their "... wrote:" attribution lines removed from ``text``, plus:

    * ``removed``: the quoted lines that were stripped;
    * ``quotes``: for each quote ``level``, the earlier ``turn`` matching the most text, with ties going to the latest;
    * ``reply_to``: the turn of the outermost resolved quote, falling back to the turn implied by a later nested quote;
    * ``depth`` in the reply tree and zero-based ``position``: each message is followed by its replies, in turn order.

    A message with no resolved quotes starts a new tree and keeps all its text, since that text has no other source. Text
    in code fences is never treated as a quote. Identical rows are deduplicated; distinct messages with the same turn are
    all kept, ordered by a hash. Null turns sort first, null text is treated as empty, null roles stay null, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    parsed_df = materialize(_parse_messages(messages))
    quoting_df = parsed_df.filter("quoted <> ''")
    candidates = parsed_df.join(
        materialize(quoting_df.select("conversation").distinct()),
        "conversation",
        "left_semi",
    )
    quotes = _resolve_quote_sources(
        _hash_passages(_split_quote_levels(quoting_df)),
        _hash_passages(candidates.select("id", _unquoted_lines().alias("text"))),
    )
    ordered_df = compute_thread_order(_infer_parents(parsed_df.select("id"), quotes))
    is_resolved = F.isnotnull("quotes")
    quoted_turns = F.expr(
        "transform(quotes, quote -> struct(quote.level AS level, quote.source.turn AS turn))"
    )
    return (
        parsed_df.dropDuplicates(["id"])
        .join(ordered_df.withColumn("reply_to", F.col("parent.turn")), "id")
        .join(quotes, "id", "left")
        .withColumn(
            "text",
            F.btrim(
                F.when(is_resolved, _unquoted_lines()).otherwise(F.col("lines")),
                F.lit("\n"),
            ),
        )
        .withColumn(
            "removed", F.when(is_resolved, F.btrim("quoted", F.lit("\n"))).otherwise("")
        )
        .withColumn("quotes", F.coalesce(quoted_turns, F.array()))
        .select(
            "id.conv_id",
            "id.turn",
            "position",
            "reply_to",
            "depth",
            "quotes",
            "role",
            "text",
            "removed",
        )
    )


def format_chats(
    linked_df: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render linked messages as chats, formatting each message's role and text with ``template``.

    Returns ``conv_id``, ``part``, the ``turns`` in thread order with their ``reply_to`` values, and ``text``. Long
    conversations are split into parts numbered from 0. Null roles are rendered as ``unknown``.
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text"
    ).alias("rendered")
    messages = F.sort_array(
        F.collect_list(F.struct("position", "turn", "reply_to", rendered))
    ).alias("messages")
    parts = linked_df.groupBy(
        "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
    ).agg(messages)
    return parts.selectExpr(
        "conv_id",
        "part",
        "messages.turn AS turns",
        "messages.reply_to",
        "array_join(messages.rendered, '') AS text",
    )


def compute_thread_order(
    nodes: DataFrame, max_collected: int = MAX_COLLECTED_MESSAGES
) -> DataFrame:
    """Return each ``id`` with its ``parent``, ``depth`` and depth-first ``position`` in its ``conversation``.

    A parent's id must sort before its children's. Conversations of up to ``max_collected`` nodes are ordered in a single
    pass, and only larger ones need multiple passes. Both strategies produce the same result.
    """
    nodes = materialize(nodes)
    sizes = nodes.groupBy("conversation").count()
    long_conversations, metrics = materialize_with_metrics(
        sizes.filter(F.col("count") > max_collected), n=F.count("*")
    )
    parts = [
        _order_by_paths(nodes.join(long_conversations, "conversation", "left_anti"))
    ]
    if metrics["n"]:
        parts.append(
            _order_by_pointer_doubling(
                nodes.join(long_conversations, "conversation", "left_semi")
            )
        )
    ordered_df = materialize(union_all(parts))
    release(nodes, long_conversations)
    return ordered_df


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's full ``lines`` and its ``quoted`` lines, with quote blocks separated by an empty line."""
    lines = F.concat(
        F.lit("\n"), F.replace(text_or_empty(), F.lit("\r\n"), F.lit("\n"))
    )
    has_quote_marker = F.col("lines").contains(">")
    quote_blocks = F.when(
        has_quote_marker,
        F.regexp_extract_all(
            "lines", F.lit(rf"(?=\n)(?:{CODE_BLOCK_PATTERN}|({QUOTE_PATTERN}))")
        ),
    )
    return messages.select(
        "conv_id", "turn", "role", "text", lines.alias("lines")
    ).select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            "conv_id", "turn", F.xxhash64("role", text_or_empty()).alias("version")
        ).alias("id"),
        "role",
        "lines",
        F.concat_ws("\n", quote_blocks).alias("quoted"),
    )


def _unquoted_lines() -> Column:
    unquoted = F.regexp_replace(
        "lines",
        rf"(?=\n)(?:({CODE_BLOCK_PATTERN})|{ATTRIBUTION_PATTERN}|{QUOTE_PATTERN})",
        "$1",
    )
    return F.when(F.col("quoted") != "", unquoted).otherwise(F.col("lines"))


def _split_quote_levels(parsed_df: DataFrame) -> DataFrame:
    """Return the ``text`` for each message and quote ``level``, with lines from other levels left empty."""

    def with_level(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(level.alias("level"), line.alias("body"))

    lines = F.transform(
        F.split(F.regexp_replace("quoted", ATTRIBUTION_PATTERN, ""), "\n"), with_level
    )
    level_text = F.expr(
        r"array_join(transform(lines, line -> if(line.level = level, line.body, '')), '\n')"
    )
    return (
        parsed_df.select("id", lines.alias("lines"))
        .withColumn(
            "level", F.explode(F.array_remove(F.array_distinct("lines.level"), 0))
        )
        .select("id", "level", level_text.alias("text"))
    )


def _hash_passages(df: DataFrame) -> DataFrame:
    """Explode ``text`` into normalized lines and sentences, each with a ``passage`` hash and its length as ``weight``."""
    # Strip spaces first, since a literal replacement is much cheaper than a regex match.
    normalized = F.expr(
        "replace(replace(replace(lower(text), ' '), '!', '.'), '?', '.')"
    )
    lines = F.split(F.replace("text", F.lit(".")), "\n")
    sentences = F.split(F.expr(r"replace(replace(text, '\n\n', '.'), '\n')"), r"\.")
    return (
        df.withColumn("text", F.regexp_replace(normalized, IGNORED_CHARS_PATTERN, ""))
        .withColumn(
            "words", F.explode(F.array_remove(F.array_union(lines, sentences), ""))
        )
        .withColumns(
            {"passage": F.xxhash64("id.conv_id", "words"), "weight": F.length("words")}
        )
        .drop("text", "words")
    )


def _resolve_quote_sources(
    quoted_passages: DataFrame, source_passages: DataFrame
) -> DataFrame:
    """Find the ``source`` of each quote ``level``, outermost first, for every message with resolvable quotes.

    Uses the threshold algorithm (Fagin, Lotem and Naor, 2003). Each passage has a sorted posting list of sources. The
    lists for a quote's passages are scanned backwards from the quote until no unseen source can beat the best match.
    This avoids a quadratic join when every message repeats the same line.
    """
    quoted_passages = materialize(quoted_passages)
    occurrences = materialize(
        union_all(
            [quoted_passages, semi_join(source_passages, quoted_passages, ["passage"])]
        )
    )
    is_source = F.isnull("level")
    ranked_df = materialize(
        with_exclusive_prefix_sum(
            occurrences, ["passage"], ["id", is_source], rank=is_source.cast("int")
        )
    )
    release(quoted_passages, occurrences)
    sources = ranked_df.filter(is_source).selectExpr("passage", "rank", "id AS source")
    pending_df = ranked_df.filter("level IS NOT NULL AND rank > 0")
    depth = INITIAL_SEARCH_DEPTH
    pass_results = []
    while True:
        best_matches, metrics = materialize_with_metrics(
            _select_best_sources(pending_df, sources, depth),
            n_open=F.count_if(~F.col("is_sure")),
        )
        pass_results.append(best_matches)
        if not metrics["n_open"]:
            break
        pending_df = ranked_df.filter("rank > 0").join(
            best_matches.filter("NOT is_sure"), QUOTE_LEVEL_KEYS, "semi"
        )
        depth = depth * INITIAL_SEARCH_DEPTH
    matches_by_id = union_all(pass_results).filter("is_sure").groupBy("id")
    quotes = materialize(
        matches_by_id.agg(
            F.sort_array(F.collect_list(F.struct("level", "source"))).alias("quotes")
        )
    )
    release(ranked_df, *pass_results)
    return quotes


def _select_best_sources(
    pending_df: DataFrame, sources: DataFrame, depth: int
) -> DataFrame:
    """Select each quote's best ``source`` among the latest ``depth`` per passage. ``is_sure`` marks final results.

    A quoted passage's ``rank`` is its number of earlier sources. An unseen source can only match passages with unscanned
    sources, and if it matches all of them, it must precede the ``frontier`` of each.
    """
    pending_df = pending_df.withColumn(
        "n_unread", F.greatest(F.col("rank") - depth, F.lit(0))
    )
    candidates = materialize(
        pending_df.withColumn(
            "rank", F.expr("explode(sequence(n_unread, rank - 1))")
        ).join(sources, ["passage", "rank"])
    )
    frontiers = candidates.filter("n_unread > 0 AND rank = n_unread").withColumnRenamed(
        "source", "frontier"
    )
    lookup_matches = frontiers.join(
        candidates.select(*QUOTE_LEVEL_KEYS, "source").distinct(), QUOTE_LEVEL_KEYS
    ).join(sources, ["passage", "source"])
    best_matches = (
        union_all(
            df.select(*QUOTE_LEVEL_KEYS, "source", "weight")
            for df in (candidates.filter("n_unread = 0"), lookup_matches)
        )
        .groupBy(*QUOTE_LEVEL_KEYS, "source")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(QUOTE_LEVEL_KEYS)
        .agg(F.max(F.struct("weight", "source")).alias("best"))
    )
    upper_bounds = frontiers.groupBy(QUOTE_LEVEL_KEYS).agg(
        F.expr("(sum(weight) AS weight, min(frontier) AS source) AS rival")
    )
    return best_matches.join(upper_bounds, QUOTE_LEVEL_KEYS, "left").selectExpr(
        *QUOTE_LEVEL_KEYS, "best.source", "(best >= rival) IS NOT FALSE AS is_sure"
    )


def _infer_parents(ids: DataFrame, quotes: DataFrame) -> DataFrame:
    """Link each message to its outermost quote's source, and each source to the next. Prefer the least nested link."""
    exploded_df = quotes.select(
        "id", "quotes", F.posexplode("quotes.source").alias("step", "parent")
    )
    candidates = exploded_df.selectExpr(
        "if(step = 0, id, quotes[step - 1].source) AS id",
        "struct(step, parent) AS claim",
    )
    return (
        union_all([ids, candidates.filter("claim.parent < id")])
        .groupBy("id")
        .agg(F.min("claim")["parent"].alias("parent"))
        .withColumn("conversation", F.struct("id.conv_id"))
    )


def _order_by_paths(nodes: DataFrame) -> DataFrame:
    """Collect each conversation's edges into one row and sort its nodes by their root-to-node paths."""

    def add_path(paths: Column, node: Column) -> Column:
        parent_path = F.get(
            paths, F.array_position("nodes.id", node["parent"]).cast("int") - 1
        )
        return F.array_append(
            paths, F.array_append(F.coalesce(parent_path, F.array()), F.size(paths))
        )

    return (
        nodes.groupBy("conversation")
        .agg(F.sort_array(F.collect_list(F.struct("id", "parent"))).alias("nodes"))
        .withColumn(
            "paths", F.aggregate("nodes", F.array().cast("array<array<int>>"), add_path)
        )
        .select(
            F.posexplode(F.sort_array(F.arrays_zip("paths", "nodes"))).alias(
                "position", "visit"
            )
        )
        .selectExpr(
            "visit.nodes.*",
            "bigint(position) AS position",
            "size(visit.paths) - 1L AS depth",
        )
    )


def _order_by_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Position each node after its parent and the subtrees of its earlier siblings.

    Subtree sizes are summed bottom-up and offsets top-down, each in O(log(max depth)) passes.
    """
    subtree_sizes = _run_pointer_doubling(
        nodes.withColumn("size", F.lit(1).cast("long")), _accumulate_subtree_sizes
    )
    siblings = subtree_sizes.withColumn("family", F.struct("conversation", "parent"))
    sibling_offsets = with_exclusive_prefix_sum(
        siblings, ["family"], ["id"], position=F.col("size")
    )
    step = F.isnotnull("parent").cast("long")
    offsets = sibling_offsets.select(
        "id",
        "parent",
        (F.col("position") + step).alias("position"),
        step.alias("depth"),
    )
    return _run_pointer_doubling(offsets, _propagate_offsets)


def _run_pointer_doubling(
    nodes: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn``, which doubles the distance to each node's ``ancestor``, until all ancestors are null."""
    nodes, metrics = materialize_with_metrics(
        nodes.withColumn("ancestor", F.col("parent")), n_open=F.count("ancestor")
    )
    while metrics["n_open"]:
        previous_nodes, (nodes, metrics) = nodes, materialize_with_metrics(
            step_fn(nodes), n_open=F.count("ancestor")
        )
        release(previous_nodes)
    return nodes.drop("ancestor")


def _advance_ancestors(nodes: DataFrame, *sum_cols: str) -> DataFrame:
    """Add the ancestor's ``sum_cols`` to each node's own, and advance its pointer to the ancestor's ancestor."""
    ancestors = nodes.select(
        F.col("id").alias("target"), F.struct("ancestor", *sum_cols).alias("above")
    )
    # Nodes without an ancestor join to themselves, to avoid skew from null join keys.
    joined_df = nodes.withColumn("target", F.coalesce("ancestor", "id")).join(
        ancestors, "target"
    )
    sums = {
        name: F.expr(f"{name} + if(ancestor IS NULL, 0, above.{name})")
        for name in sum_cols
    }
    return joined_df.withColumns(sums | {"ancestor": F.col("above.ancestor")}).drop(
        "target", "above"
    )


def _accumulate_subtree_sizes(nodes: DataFrame) -> DataFrame:
    descendant_sizes = nodes.groupBy(F.col("ancestor").alias("id")).agg(
        F.sum("size").alias("below")
    )
    return (
        _advance_ancestors(nodes)
        .join(descendant_sizes, "id", "left")
        .withColumn("size", F.expr("size + zeroifnull(below)"))
        .drop("below")
    )


def _propagate_offsets(nodes: DataFrame) -> DataFrame:
    return _advance_ancestors(nodes, "position", "depth")
