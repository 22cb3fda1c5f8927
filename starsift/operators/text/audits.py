"""Data quality checks for documents, and audits of what cleaning, clipping and token filtering remove."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    split,
    try_divide,
    when,
)

from starsift.domain import REVIEW_SEPARATOR, STRATUM_KEY
from starsift.functions.cleaning import RewriteRule
from starsift.functions.columns import (
    nested_literal,
    first_matching_label,
    bind_once,
    alias_columns,
)
from starsift.functions.text import is_blank, is_in_list, word_count
from starsift.operators.percentiles import (
    compute_interpolated_percentiles,
    compute_medians,
)
from starsift.operators.text.documents import GROUP_AVERAGES, is_usable
from starsift.operators.text.preparation import (
    BROAD,
    CAUSE_VIEWS,
    TokenPolicy,
    WordLists,
    document_tokens,
)
from starsift.settings import CorpusSettings
from starsift.sources.scratch import materialize

_SUMMARY_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
_AUDITED_LISTS = ("protected", "technical", "remedy", "delivery")

# Tokens that preprocessing should remove: the HTML line break tag and the review separator.
_ARTEFACT_TOKENS = ("br", REVIEW_SEPARATOR.strip())
# Sentinel values. They contain a space, so they cannot collide with real tokens.
_ANY_TEXT, _NON_ASCII = "any text", "not ascii"

_LOW_RETENTION_THRESHOLD = 0.40
_LOW_DIVERSITY_THRESHOLD = 0.20
_REPEATED_WORD_PATTERN = r" ([^ ]++) \1 \1 \1 "


def document_profile(documents: DataFrame, settings: CorpusSettings) -> DataFrame:
    """Profile document volume, size, usability and leftover artefacts per cohort and stratum."""
    usable = is_usable(settings)
    text = col("aggregated_text")
    length = F.length("aggregated_text")
    metrics = {
        "document_count": "count(*)",
        "total_sampled_reviews": "sum(sampled_review_count)",
        "min_sampled_reviews": "min(sampled_review_count)",
        "max_sampled_reviews": "max(sampled_review_count)",
        "average_text_length": avg(length),
        "min_text_length": F.min(length),
        "max_text_length": F.max(length),
        "usable_document_count": count_if(usable),
        "break_token_count": count_if(usable & text.rlike(r"br\b(?<!\wbr)")),
        "digit_sequence_count": count_if(usable & text.rlike("[0-9]{2}")),
        "very_long_count": count_if(
            usable & (length > settings.very_long_document_length)
        ),
    }
    return documents.groupBy("sentiment_cohort", *STRATUM_KEY).agg(
        *alias_columns(metrics)
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """Count data quality violations in the document table, returning one row per ``metric``."""
    text = col("aggregated_text")
    checks = {
        "blank_text_count": is_blank(text),
        **{
            f"null_{name}_count": isnull(name)
            for name in ("price_band", "issue_priority_level", "product_display_name")
        },
        "html_entity_count": text.rlike("&[A-Za-z]+;"),
        "non_ascii_count": octet_length(text) != F.length(text),
        "double_space_count": text.contains("  "),
    }
    counts_by_id = documents.groupBy("document_id").agg(
        count("*").alias("copies"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    totals = {
        "document_count": "coalesce(sum(copies), 0)",
        "repeated_document_id_count": "coalesce(sum(copies - 1), 0)",
        **{name: f"coalesce(sum({name}), 0)" for name in checks},
    }
    return counts_by_id.agg(*alias_columns(totals)).unpivot(
        [], list(totals), "metric", "value"
    )


def compute_length_distribution(documents: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact percentiles of five document measures."""
    measure_cols = ["sampled_review_count", *GROUP_AVERAGES]
    measures = materialize(
        documents.selectExpr(
            "length(aggregated_text) AS aggregated_text_length", *measure_cols
        )
    )
    summary_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count, avg({name}) AS mean_value, "
        f"stddev_samp({name}) AS std_value, double(min({name})) AS min_value, double(max({name})) AS max_value)"
        for name in measures.columns
    )
    percentiles = compute_interpolated_percentiles(
        measures, [], measures.columns, _SUMMARY_PERCENTILES
    )
    return (
        measures.selectExpr(f"array({summary_structs}) AS moments")
        .select(inline("moments"))
        .join(broadcast(percentiles), "measure", "left")
        .select(
            "measure",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *percentiles.columns[1:],
            "max_value",
        )
    )


def audit_preparation(cleaned: DataFrame, policy: TokenPolicy) -> DataFrame:
    """Report word counts per preprocessing step and low-content counts for clipped, unclipped and all documents."""
    clipped_text = array_join("reviews", REVIEW_SEPARATOR)
    document_stats = {
        "raw": word_count("aggregated_text"),
        "preclip": word_count(array_join("clean_reviews", REVIEW_SEPARATOR)),
        "postclip": word_count(clipped_text),
        "token_count": "size(tokens)",
        "distinct_tokens": "size(array_distinct(tokens))",
        "stutters": concat(lit(" "), clipped_text, lit(" ")).rlike(
            _REPEATED_WORD_PATTERN
        ),
    }
    metrics = {
        "document_count": "count(*)",
        "total_sampled_reviews": "sum(sampled_review_count)",
        **{
            f"average_{step}_word_count": f"avg({step})"
            for step in ("raw", "preclip", "postclip")
        },
        "average_token_count": "avg(token_count)",
        "blank_count": "count_if(token_count = 0)",
        "under_100_words_count": "count_if(postclip < 100)",
        "under_50_tokens_count": "count_if(token_count < 50)",
        "low_retention_count": f"count_if(try_divide(preclip, raw) < {_LOW_RETENTION_THRESHOLD})",
        "low_variety_count": f"count_if(try_divide(distinct_tokens, token_count) < {_LOW_DIVERSITY_THRESHOLD})",
        "repeated_sequence_count": "count_if(stutters)",
    }
    return (
        cleaned.withColumn("tokens", document_tokens(policy, BROAD))
        .select(
            "clipping_applied", "sampled_review_count", *alias_columns(document_stats)
        )
        .selectExpr(
            "*",
            "explode(array('all', if(clipping_applied, 'clipped', 'unclipped'))) document_group",
        )
        .groupBy("document_group")
        .agg(*alias_columns(metrics))
    )


def cause_text_quality(texts: DataFrame) -> DataFrame:
    """Report blank and short document counts, and mean and median token counts, for both cause views."""
    stack_args = ", ".join(f"'{view}', {view}_token_count" for view in CAUSE_VIEWS)
    token_counts = materialize(
        texts.selectExpr(
            f"stack({len(CAUSE_VIEWS)}, {stack_args}) AS (text_view, token_count)"
        )
    )
    metrics = {
        "document_count": "count(*)",
        "blank_count": "count_if(token_count = 0)",
        "under_30_tokens_count": "count_if(token_count < 30)",
        "under_50_tokens_count": "count_if(token_count < 50)",
        "average_token_count": "avg(token_count)",
    }
    medians = broadcast(compute_medians(token_counts, ["text_view"], ["token_count"]))
    return (
        token_counts.groupBy("text_view")
        .agg(*alias_columns(metrics))
        .join(medians, "text_view")
    )


def token_policy_audit(tokenised: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute document frequency per listed token. A null token row counts documents with any token in that list."""
    tokens_by_list = nested_literal(
        {name: sorted(word_lists.union(name)) for name in _AUDITED_LISTS},
        "map<string, array<string>>",
    )
    documents = tokenised.filter("size(tokens) > 0")
    token_matches = (
        documents.select(
            array_intersect("tokens", flatten(map_values(tokens_by_list))).alias(
                "listed"
            )
        )
        .select("listed", explode(tokens_by_list).alias("list_name", "members"))
        .selectExpr("list_name", "array_intersect(listed, members) AS held")
        .filter("size(held) > 0")
        .selectExpr(
            "list_name", "explode(array_append(held, NULL)) AS token", "1 AS documents"
        )
    )
    zero_counts = tokenised.sparkSession.range(1, numPartitions=1).select(
        explode(map_keys(tokens_by_list)).alias("list_name"), lit(0).alias("documents")
    )
    return (
        token_matches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("list_name", "token")
        .agg(F.sum("documents").alias("document_count"))
        .withColumn(
            "document_ratio", try_divide("document_count", lit(documents.count()))
        )
    )


def audit_token_retention(
    documents: DataFrame, rewrites: Sequence[RewriteRule], policy: TokenPolicy
) -> DataFrame:
    """Count the documents containing each tracked token in the raw, cleaned and modelling text.

    Merged phrases and listed words should be retained, while artefacts and non-ASCII characters should be removed.
    Tokens found in no document still get a row, since a zero count can reveal that cleaning dropped them.
    """
    tokens_by_check = {
        "phrase": {
            word
            for rule in rewrites
            for word in rule.replacement.split(" ")
            if "_" in word
        },
        "protected": policy.lists.union("protected"),
        "technical": policy.lists.union("technical"),
        "residue": set(_ARTEFACT_TOKENS),
    }
    checks = [
        {"check_type": kind, "token": word, "sign": word}
        for kind in tokens_by_check
        for word in sorted(tokens_by_check[kind])
    ]
    checks.append({"check_type": "non_ascii", "token": "", "sign": _NON_ASCII})
    tracked_tokens = set().union(*tokens_by_check.values()) - {""}

    def extract_markers(text: Column) -> Column:
        matched_tokens = array_distinct(
            F.filter(split(text, " "), lambda word: is_in_list(word, tracked_tokens))
        )
        return concat(
            matched_tokens,
            array(
                lit(_ANY_TEXT), when(octet_length(text) > F.length(text), _NON_ASCII)
            ),
        )

    step_texts = {
        "raw_document_count": col("aggregated_text"),
        "clean_document_count": array_join("reviews", REVIEW_SEPARATOR),
        "modeling_document_count": array_join(document_tokens(policy, BROAD), " "),
    }
    counts = materialize(
        documents.select(
            posexplode(
                array(
                    *[bind_once(text, extract_markers) for text in step_texts.values()]
                )
            ).alias("step", "signs")
        )
        .selectExpr("step", "explode(signs) AS sign")
        .groupBy("sign")
        .agg(
            *alias_columns(
                {
                    name: f"count_if(step = {step})"
                    for step, name in enumerate(step_texts)
                }
            )
        )
    )
    total_documents = (
        counts.filter(col("sign") == _ANY_TEXT)
        .selectExpr("coalesce(sum(raw_document_count), 0)")
        .first()[0]
    )
    statuses = {
        "Present": "modeling_document_count > 0",
        "Removed": "raw_document_count + clean_document_count > 0",
    }
    return (
        documents.sparkSession.range(1)
        .select(
            inline(
                nested_literal(
                    checks,
                    "array<struct<check_type: string, token: string, sign: string>>",
                )
            )
        )
        .join(broadcast(counts), "sign", "left")
        .fillna(0)
        .selectExpr(
            "check_type",
            "token",
            f"{total_documents}L AS total_document_count",
            *step_texts,
        )
        .withColumn("token_status", first_matching_label(statuses, "Absent"))
    )
