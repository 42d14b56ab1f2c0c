"""Report queries that each apply one operator to a full corpus table and return one summary row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import is_in, named_columns
from holdfast.llm.chat_formatting import (
    format_chats,
    extract_loss_text,
    parse_formatted_turns,
)
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.documents import IS_HELD_OUT, read_corpus_table, with_struct_fields
from holdfast.llm.language_id import LanguageModel
from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.quality_classifier import QualityClassifier
from holdfast.llm.quality_rules import LINE_RULES, apply_quality_rules
from holdfast.llm.simhash import find_near_duplicates
from holdfast.llm.tokenizing import encode_and_decode
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_url_rules,
    generate_seed_labels,
)

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format chat records, then hash the turns and loss text parsed back from the formatted output."""
    parsed = with_struct_fields(
        format_chats(records),
        F.struct(
            parse_formatted_turns().alias("turns"), extract_loss_text().alias("loss")
        ),
    )
    return parsed.select(
        "conv_id",
        *named_columns(
            n_turns="bigint(size(turns))",
            turns_sha256=r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256)",
            loss_chars="bigint(length(loss))",
            loss_sha256="sha2(loss, 256)",
            formatted_chars="bigint(length(formatted))",
        ),
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning `doc_id`, token count, digests of the ids and decoded text, and the ids."""
    digests = named_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return encode_and_decode(docs).select("doc_id", *digests, "token_ids")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_token_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_cols
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit a quality classifier on the labels in `data_dir`, excluding held-out documents."""
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(spark, docs, data_dir).score(docs)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without line runs that occur earlier in the corpus, plus removal statistics."""
    summary_cols = named_columns(
        n_removed_runs="bigint(size(removed_runs))",
        n_removed_lines="aggregate(removed_runs, 0L, (total, run) -> total + run.end - run.start)",
        longest_repeat="bigint(longest_repeat)",
    )
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "text", *summary_cols)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `LISTED_URL_RULES`, falling back to rules mined from seed labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, LISTED_URL_RULES, mine_url_rules(generate_seed_labels(pages))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(f"NOT {IS_HELD_OUT}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, the number of lines removed per rule, and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    removed_line_cols = (
        f"bigint(removed_lines['{name}']) AS n_{name}_lines" for name in LINE_RULES
    )
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.selectExpr(
        "doc_id", *count_cols, "base_failed", "kept", "lost_share", *removed_line_cols
    )
