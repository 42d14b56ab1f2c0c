"""URL filtering using curated host and path rules, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array_expr, literal, named_columns
from holdfast.llm.documents import with_struct_fields, with_lookup
from holdfast.runtime.scratch import ScratchTable, discard
from holdfast.runtime.small import broadcast_if_small, broadcast_or_salted_join

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug sales, advertising or spam.
SEED_WORDS = """
    casino poker bet bets betting slots lottery adult porn xxx sex escort pills viagra ads adserver spam warez
""".split()

_URL_PART_TEMPLATE = (
    "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([?][^#]*)?', {})"
)
_HOST = f"translate({_URL_PART_TEMPLATE.format(1)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PATH = _URL_PART_TEMPLATE.format(2)
_QUERY = _URL_PART_TEMPLATE.format(3)

# Tokens are split into groups of this size to bound the size of the baskets passed to FP-growth.
_GROUP_SIZE = 3


def _words(part_expr: str) -> str:
    return rf"regexp_extract_all(lower({part_expr}), r'\p{{L}}+', 0)"


# A URL's distinct alphabetic tokens, each prefixed with its URL component, such as `host:shop` or `path:cart`.
_TOKENS = "array_distinct(concat({}))".format(
    ", ".join(
        f"transform({_words(part_expr)}, word -> '{prefix}:' || word)"
        for prefix, part_expr in {
            "host": _URL_PART_TEMPLATE.format(1),
            "path": _PATH,
            "query": _QUERY,
        }.items()
    )
)


class ListedRule(NamedTuple):
    """A curated rule matching a lowercase host and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Rule mining thresholds. Support must reach both `min_support` (a fraction of distinct labels) and `min_count`."""

    min_support: float = 0.001
    min_count: int = 2
    min_confidence: float = 0.9
    max_tokens: int = 3


def generate_seed_labels(
    pages: DataFrame, keywords: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Bootstrap `(url, verdict)` labels when no reviewed pages exist, blocking hosts that contain one of the keywords.

    Rules mined from these labels generalize beyond the keywords to the tokens that co-occur with them.
    """
    has_keyword = (
        f"arrays_overlap({_words(_HOST)}, {array_expr(map(literal, keywords))})"
    )
    return pages.selectExpr(
        "url", f"if({has_keyword}, '{BLOCK}', '{ALLOW}') AS verdict"
    )


def mine_url_rules(
    labels: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules from URL token itemsets to verdicts, using all of `labels (url, verdict)`.

    Returns `tokens`, `verdict`, `support` (the number of URLs with these tokens and this verdict), `confidence` (their
    fraction of all URLs with these tokens) and `key` (the rarest token, used to index the rule). Labels are
    deduplicated; null URLs and verdicts other than allow and block are ignored.

    FP-growth generates candidate itemsets, which are then counted exactly by matching them against the labels.
    """
    valid_labels = (
        labels.filter(f"url IS NOT NULL AND verdict IN ('{ALLOW}', '{BLOCK}')")
        .select("url", "verdict")
        .distinct()
    )
    examples = ScratchTable(
        valid_labels.selectExpr("url", "verdict", f"{_TOKENS} AS url_tokens")
    )
    min_count = max(
        settings.min_count, math.ceil(settings.min_support * examples.n_rows)
    )
    occurrences = examples.rows.selectExpr(
        "url", "verdict", "explode(url_tokens) AS token"
    )
    frequent_tokens = ScratchTable(
        occurrences.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    itemsets = _mine_frequent_itemsets(
        broadcast_or_salted_join(occurrences, frequent_tokens, ["token"]),
        min_count,
        settings,
    )
    itemset_tokens = itemsets.rows.selectExpr(
        "tokens", "explode(tokens) AS token"
    ).join(broadcast_if_small(frequent_tokens), "token")
    rule_index = ScratchTable(
        itemset_tokens.groupBy("tokens").agg(
            *named_columns(key="min(struct(count, token)).token")
        )
    )
    url_counts = examples.rows.groupBy("url_tokens", "verdict").count()
    with_support = (
        _match_rules(url_counts, rule_index)
        .groupBy("tokens", "key", "verdict")
        .agg(*named_columns(support="sum(count)"))
    )
    with_confidence = with_support.selectExpr(
        "*", "support / sum(support) OVER (PARTITION BY tokens) AS confidence"
    )
    rules = ScratchTable(
        with_confidence.filter(
            f"support >= {min_count} AND confidence >= {literal(settings.min_confidence)}"
        )
    )
    discard(examples, frequent_tokens, itemsets, rule_index)
    return rules.rows


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `mined_rule` and `verdict` for each row's `url`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end, with A-Z lowercased. The path continues
    to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    The longest match in `listed_rules` (the first on ties) takes precedence and is reported in `rule`. Otherwise,
    the `mined_rules` whose tokens all occur in the URL are ranked by highest confidence, highest support, fewest
    tokens and token order, and the top rule's tokens are reported in `mined_rule`. Unmatched URLs are allowed.
    """
    all_rules = ScratchTable(mined_rules)
    # Prune dominated rules: a rule outranked by one using a subset of its tokens can never be selected.
    non_dominated = _select_best_rules(
        all_rules.rows.selectExpr("tokens AS url_tokens"), all_rules
    ).filter("tokens = url_tokens")
    rule_index = ScratchTable(
        all_rules.rows.join(non_dominated, ["tokens", "verdict"], "semi")
    )
    best_rules = ScratchTable(
        _select_best_rules(pages.selectExpr(f"{_TOKENS} AS url_tokens"), rule_index)
    )
    discard(all_rules, rule_index)
    joined, match_col = with_lookup(pages, _TOKENS, best_rules, skewed=True)
    parsed = with_struct_fields(
        joined, F.expr(f"struct({_HOST} AS host, {_PATH} AS path)")
    )
    result_template = "named_struct('rule', {}, 'mined_rule', {}, 'verdict', {})"
    listed_exprs = [
        f"if({_rule_condition(rule)}, {result_template.format(literal(rule.host + rule.path), 'NULL', literal(rule.verdict))}, NULL)"
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    fallback_expr = result_template.format(
        "string(NULL)",
        f"array_join({match_col}.tokens, ' ')",
        f"nvl({match_col}.verdict, '{ALLOW}')",
    )
    return with_struct_fields(
        parsed, F.expr(f"coalesce({', '.join([*listed_exprs, fallback_expr])})")
    ).drop(match_col)


def _rule_condition(rule: ListedRule) -> str:
    return f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"


def _match_rules(urls: DataFrame, rule_index: ScratchTable) -> DataFrame:
    """Join each URL to the rules whose tokens it contains, using each rule's indexed token as the join key."""
    candidates = broadcast_or_salted_join(
        urls.withColumn("key", F.explode("url_tokens")), rule_index, ["key"]
    )
    return candidates.filter("size(array_except(tokens, url_tokens)) = 0")


def _select_best_rules(urls: DataFrame, rule_index: ScratchTable) -> DataFrame:
    """Return the `tokens` and `verdict` of the top-ranked rule for each distinct `url_tokens` that has a match."""
    best_rule_agg = named_columns(
        best="min(struct(-confidence, -support, size(tokens), tokens, verdict))"
    )
    by_tokens = _match_rules(urls.distinct(), rule_index).groupBy("url_tokens")
    return by_tokens.agg(*best_rule_agg).select(
        "url_tokens", "best.tokens", "best.verdict"
    )


def _mine_frequent_itemsets(
    occurrences: DataFrame, min_count: int, settings: MiningSettings
) -> ScratchTable:
    """Return sorted candidate `tokens`, including all itemsets of up to `max_tokens` in `min_count` URLs of one verdict.

    FP-growth enumerates every subset of a frequent basket, so a single large site with long URLs would be intractable.
    Long URLs are therefore split into short baskets, one per combination of `max_tokens` token groups. Each of a URL's
    itemsets appears in at least one basket, so counts may be overestimated but never underestimated.
    """
    by_url = occurrences.groupBy("url", "verdict").agg(
        *named_columns(tokens="sort_array(collect_list(token))")
    )
    partial_baskets = by_url.selectExpr(
        "tokens", "array(verdict) AS items", "-1 AS part"
    )
    for remaining in range(settings.max_tokens, 0, -1):
        last_part = (
            f"greatest(part + 1, int(ceil(size(tokens) / {_GROUP_SIZE})) - {remaining})"
        )
        token_group = f"slice(tokens, part * {_GROUP_SIZE} + 1, {_GROUP_SIZE})"
        exploded = partial_baskets.withColumn(
            "part", F.expr(f"explode(sequence(part + 1, {last_part}))")
        )
        partial_baskets = exploded.withColumn(
            "items", F.expr(f"concat(items, {token_group})")
        )
    baskets = ScratchTable(partial_baskets.select("items"))
    itemsets = baskets.rows
    if baskets.n_rows >= min_count:
        n_partitions = int(
            occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / baskets.n_rows, numPartitions=n_partitions
        )
        itemsets = fp_growth.fit(baskets.rows).freqItemsets
    candidates = itemsets.selectExpr(
        "items",
        f"sort_array(array_except(items, array('{ALLOW}', '{BLOCK}'))) AS tokens",
    )
    with_verdict = candidates.filter(
        f"size(tokens) BETWEEN 1 AND least({settings.max_tokens}, size(items) - 1)"
    )
    distinct_itemsets = ScratchTable(with_verdict.select("tokens").distinct())
    discard(baskets)
    return distinct_itemsets
