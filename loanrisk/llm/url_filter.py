"""URL allow/block classification using rules, with gradient-boosted trees as the fallback.

The model uses only lexical URL features and per-suffix label statistics. Everything here runs
inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.draws import DEFAULT_SEED, long_seed
from loanrisk.llm.corpus import BROADCAST_ROWS, bounded_sample, temp_column_name
from loanrisk.operators.skew import skew_lookup_join
from loanrisk.sources.workspace import materialize

URL = "url"
ALLOW, BLOCK = "allow", "block"

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_SMOOTHING_URLS = 20
# Minimum number of labelled URLs for a suffix to get its own statistics. This guards against
# target leakage from a URL's own label into its features.
_MIN_SUFFIX_URLS = 10
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching a host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Host and path suffix statistics, plus a GBT model if the training data had both classes."""

    block_rate: float
    suffixes: tuple[DataFrame, ...]
    trees: GBTClassificationModel | None
    suffix_counts: tuple[int, ...] = ()


def extract_host(url: Column) -> Column:
    """Extract the host and lowercase its ASCII letters, or return "" if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or return "" if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Block rules take precedence on ties.
    """
    pages = pages.withColumns(
        {"host": extract_host(F.col(URL)), "path": extract_path(F.col(URL))}
    )
    name = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        matches = rule.fits(F.col("host"), F.col("path"))
        name = name.when(matches, rule.name)
        verdict = verdict.when(matches, rule.verdict)
    return pages.withColumns({"rule": name, "verdict": verdict})


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric lexical features of a URL, keyed by name. Null URLs are treated as empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = extract_host(url), extract_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": _character_ratio(digits, url),
        "host_digit_ratio": _character_ratio(digits, host),
        "host_hyphen_ratio": _character_ratio("-", host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "parameter_length": F.length(query),
    }


def fit_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = DEFAULT_SEED,
) -> UrlModel:
    """Fit a URL classifier on a DataFrame with ``url`` and ``verdict`` columns.

    Suffix statistics are computed over all labelled URLs. The trees are fitted on a seeded sample
    of at most ``max_training_rows``. Rows with nulls are ignored. URLs are deduplicated and labelled
    as blocked if any duplicate is blocked. With only one class, the model always predicts that
    class; with no training data, it allows every URL.
    """
    examples = (
        labelled_df.filter(F.isnotnull(URL) & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(URL)
        .agg(F.max((F.col("verdict") == BLOCK).cast("double")).alias("label"))
    )
    examples = materialize(examples, "labelled-urls")
    count, block_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    if block_rate in (0, 1):
        return UrlModel(block_rate, (), None)

    rate = (F.sum("label") + _SMOOTHING_URLS * block_rate) / (
        F.count("*") + _SMOOTHING_URLS
    )
    suffix_stats = tuple(
        materialize(
            examples.groupBy(suffix.alias("suffix"))
            .agg(rate.alias("rate"), F.count("*").alias("urls"))
            .filter(F.col("urls") >= _MIN_SUFFIX_URLS)
            .select("suffix", "rate", (F.col("urls") / count).alias("share")),
            "url-suffixes",
        )
        for suffix in _suffixes(F.col(URL))
    )
    model = UrlModel(
        block_rate, suffix_stats, None, tuple(df.count() for df in suffix_stats)
    )
    sample = bounded_sample(examples, URL, max_training_rows, seed, "url sample")
    # The joins may shuffle, so run them before the repartition and sort that make the fit
    # deterministic.
    sample, stats_cols = _with_suffix_statistics(sample, model)
    partition_id = F.pmod(F.hash(URL), F.lit(_TRAINING_PARTITIONS))
    sample = sample.repartitionById(
        _TRAINING_PARTITIONS, partition_id
    ).sortWithinPartitions(URL)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.2, seed=long_seed(seed, "url trees")
    )
    train_df = sample.withColumn(
        "features", _build_feature_vector(stats_cols, block_rate)
    )
    return replace(model, trees=classifier.fit(train_df))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_score`` and the ``verdict``.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its score is at least
    ``threshold``. Rows are classified independently, so duplicates get identical results. A shuffle
    occurs only when a suffix table is too large to broadcast. Null URLs are treated as empty, and
    long URLs are not truncated. Existing output columns are overwritten. Empty input produces
    empty output.
    """
    if model.trees is None:
        scored = pages.withColumn("block_score", F.lit(model.block_rate))
    else:
        features_col = temp_column_name()
        probability_col = temp_column_name()
        gbt = (
            model.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        gbt = gbt.setRawPredictionCol("").setPredictionCol("")
        pages, stats_cols = _with_suffix_statistics(pages, model)
        scored = gbt.transform(
            pages.withColumn(
                features_col, _build_feature_vector(stats_cols, model.block_rate)
            )
        )
        scored = scored.withColumn(
            "block_score", vector_to_array(F.col(probability_col))[1]
        )
        scored = scored.drop(features_col, probability_col, *stats_cols)
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return apply_rules(scored, rules).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _character_ratio(characters: str, text: Column) -> Column:
    other_count = F.length(F.translate(text, characters, ""))
    return (F.length(text) - other_count) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits, in a single pass over the sorted characters."""

    def n_log_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(last_char: Column, run_length: Column, total: Column) -> Column:
        return F.struct(
            last_char.alias("last"), run_length.alias("run"), total.alias("total")
        )

    def update_state(state: Column, character: Column) -> Column:
        return F.when(
            character == state["last"],
            make_state(character, state["run"] + 1, state["total"]),
        ).otherwise(
            make_state(character, F.lit(1), state["total"] + n_log_n(state["run"]))
        )

    n_log_n_sum = F.aggregate(
        F.sort_array(F.split(text, "")),
        make_state(F.lit(""), F.lit(0), F.lit(0.0)),
        update_state,
        lambda state: state["total"] + n_log_n(state["run"]),
    )
    length = F.greatest(F.length(text), F.lit(1))
    return F.log2(length) - n_log_n_sum / length


def _suffixes(url: Column) -> tuple[Column, Column, Column]:
    """Return the top-level domain, the host's last two labels and the path's file extension."""
    host = extract_host(url)
    extension = F.regexp_extract(extract_path(url), r"\.([A-Za-z0-9]{1,8})\z", 1)
    return (
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        F.lower(extension),
    )


def _with_suffix_statistics(
    df: DataFrame, model: UrlModel
) -> tuple[DataFrame, list[str]]:
    """Left join each suffix table as a struct column; return the result and new column names."""
    stats_cols = []
    lookups = zip(_suffixes(F.col(URL)), model.suffixes, model.suffix_counts)
    for suffix, stats_df, row_count in lookups:
        name = temp_column_name()
        lookup_df = stats_df.select("suffix", F.struct("*").alias(name))
        if row_count <= BROADCAST_ROWS:
            join_condition = suffix == F.col(name)["suffix"]
            df = df.join(F.broadcast(lookup_df.select(name)), join_condition, "left")
        else:
            # Nest the input columns in a struct to avoid name collisions in the lookup join.
            nested_df = df.select(suffix.alias("suffix"), F.struct("*").alias("row"))
            nested_df = nested_df.withColumn("identity", F.xxhash64(F.to_json("row")))
            df = skew_lookup_join(nested_df, lookup_df, "suffix", "identity").select(
                "row.*", name
            )
        stats_cols.append(name)
    return df, stats_cols


def _build_feature_vector(stats_cols: Sequence[str], block_rate: float) -> Column:
    values = list(lexical_features(F.col(URL)).values())
    for stats in map(F.col, stats_cols):
        values += [
            F.nvl(stats["rate"], F.lit(block_rate)),
            F.nvl(stats["share"], F.lit(0)),
        ]
    return array_to_vector(F.array(*(value.cast("double") for value in values)))
