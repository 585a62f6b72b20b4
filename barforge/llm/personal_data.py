"""Detect PII with fixed rules and context patterns bootstrapped from them, using only built-in Spark functions.

Rule matches serve as seeds. A pattern is the one or two words before or after an identifier, such as
"reach me _". Patterns and identifiers form a bipartite graph that is scored iteratively, as in Riloff and Jones,
"Learning Dictionaries for Information Extraction by Multi-Level Bootstrapping" (1999): a pattern's trust score
comes from its identifiers and propagates to those that no rule matches. These in turn can support new patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.spans import Detector, add_spans, detect_spans, evaluate_once, span
from barforge.runtime import materialize, materialize_with_count


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.when(
        F.length(digits) <= 19,
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0,
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Matching starts only at the end of a character run or the previous match, and never backtracks. This does not
# affect results, but keeps matching linear-time and avoids stack overflows on very long runs.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ["@"],
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        accepts=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    Detector(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        accepts=lambda value: evaluate_once(_extract_digits(value), _passes_luhn),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        ["+"],
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
LEARNT_PREFIX = "likely_"

# Candidate identifiers: groups of digits, or five or more characters that include a digit or an at sign.
_IDENTIFIER_CHARACTER = r"[\w@.%+/-]"
_IDENTIFIER_DETECTOR = Detector(
    "identifier",
    rf"(?<!{_IDENTIFIER_CHARACTER})(?:[+(]?[0-9][ ().0-9-]{{4,40}}[0-9](?![\w@])|(?=[A-Za-z_.%+/-]*+[0-9@])[\w@]{_IDENTIFIER_CHARACTER}{{3,}}\w)",
)
_WORD_PATTERN = r"\p{L}++"
_LEFT_CONTEXT_PATTERN = rf"""(?<!\p{{L}})(?:({_WORD_PATTERN})[ '-])?({_WORD_PATTERN})[\s:=#"'(<\[]{{1,4}}$"""
_RIGHT_CONTEXT_PATTERN = (
    rf"""^[ ,"')>\]]{{1,3}}({_WORD_PATTERN})(?:[ '-]({_WORD_PATTERN}))?"""
)
_PHRASE_BUCKETS = 1 << 20
# Discovered identifiers always score lower than seeds, so trust decays along a chain of patterns.
_DAMPING = 0.9


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of scoring ``rounds``.

    A pattern needs ``min_support`` distinct known identifiers of one kind, and a mean trust of ``min_confidence``
    over all its identifiers. Its words must also be adjacent to an identifier in at least ``min_selectivity`` of
    their occurrences in the corpus, which filters out words that are merely common.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_selectivity: float = 0.5
    rounds: int = 5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``spans``: rule matches and identifiers next to a trusted pattern.

    The latter have their kind prefixed with ``likely_``. ``seeds`` can supply extra known identifiers as ``value``
    and ``kind``; they are reported like discovered ones. Ties between kinds go to the last in alphabetical order.
    Null and empty texts have no spans. Duplicate rows and rows with null ids each produce an output row, and
    duplicates do not increase a pattern's support.
    """
    text = F.col("text")
    candidates = F.transform(_IDENTIFIER_DETECTOR.matches(text), _build_mention)
    detections = F.struct(
        detect_spans(text, PII_DETECTORS).alias("spans"), candidates.alias("mentions")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scanned_df = materialize(
        docs.select(
            row_id, "doc_id", F.when(text.rlike("[0-9@]"), detections).alias("found")
        )
    )
    mentions_df = scanned_df.select("row", F.inline("found.mentions"))
    contexts_df = mentions_df.withColumn("pattern", F.explode("patterns"))

    known_df = mentions_df.select("value", "kind").dropna()
    if seeds is not None:
        seeds = seeds.select("value", "kind").dropna().distinct()
        known_df = known_df.unionByName(seeds)
    patterns_df = find_trusted_patterns(
        _build_selective_edges(docs, contexts_df, settings), known_df, settings
    )

    tagged_df = (
        contexts_df.drop("kind")
        .join(patterns_df, "pattern")
        .select("row", "start", "end", "kind", "trust")
    )
    if seeds is not None:
        seed_matches_df = (
            mentions_df.drop("kind")
            .join(seeds, "value")
            .withColumn("trust", F.lit(1.0))
        )
        tagged_df = tagged_df.unionByName(seed_matches_df.select(*tagged_df.columns))
    prefixed_kind = F.concat(F.lit(LEARNT_PREFIX), F.col("kind"))
    learnt_spans = _select_most_trusted(tagged_df, "row", "start", "end").groupBy("row")
    learnt_spans = learnt_spans.agg(
        F.collect_list(span(F.col("start"), F.col("end"), prefixed_kind)).alias(
            "learnt"
        )
    )
    spans = add_spans(F.coalesce("found.spans", F.array()), F.col("learnt"))
    return scanned_df.join(learnt_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def find_trusted_patterns(
    edges_df: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return each trusted ``pattern`` with its ``kind`` and ``trust`` score.

    ``edges_df`` holds distinct (``pattern``, ``value``) pairs, with the pattern's distinct value count in ``values``.
    Iteration stops early when a round adds no new patterns.
    """
    seeds = materialize(
        _select_most_trusted(seeds.withColumn("trust", F.lit(1.0)), "value")
    )
    identifiers_df, pattern_count = seeds, 0
    for _ in range(settings.rounds):
        scored_df = (
            edges_df.join(identifiers_df, "value")
            .groupBy("pattern", "kind")
            .agg(
                F.count("*").alias("support"),
                (F.sum("trust") / (F.max("values") + 1)).alias("trust"),
            )
            .filter(
                (F.col("support") >= settings.min_support)
                & (F.col("trust") >= settings.min_confidence)
            )
        )
        previous_count, (patterns_df, pattern_count) = (
            pattern_count,
            materialize_with_count(_select_most_trusted(scored_df, "pattern")),
        )
        if pattern_count == previous_count:
            break
        trust = _DAMPING * (1 - F.product(1 - F.col("trust")))
        discovered_df = (
            edges_df.join(patterns_df, "pattern")
            .groupBy("value", "kind")
            .agg(trust.alias("trust"))
        )
        identifiers_df = materialize(
            _select_most_trusted(seeds.unionByName(discovered_df), "value")
        )
    return patterns_df


def _build_mention(match: Column) -> Column:
    """Build a candidate identifier struct with its context ``patterns``, and a ``kind`` if a rule fully matches it."""
    value = match["value"]
    outer_left, left = (
        F.regexp_extract(F.lower(match["before"]), _LEFT_CONTEXT_PATTERN, group)
        for group in (1, 2)
    )
    right, outer_right = (
        F.regexp_extract(F.lower(match["after"]), _RIGHT_CONTEXT_PATTERN, group)
        for group in (1, 2)
    )
    placeholder = F.lit("_")
    patterns = [
        F.when(outermost_word != "", F.concat_ws(" ", *words))
        for outermost_word, words in (
            (left, (left, placeholder)),
            (outer_left, (outer_left, left, placeholder)),
            (right, (placeholder, right)),
            (outer_right, (placeholder, right, outer_right)),
        )
    ]
    kinds = [
        F.when(
            value.rlike(f"^(?:{detector.pattern})$"),
            F.when(detector.accepts(value), detector.kind),
        )
        for detector in PII_DETECTORS
    ]
    mention = match.dropFields("before", "after").withField("kind", F.coalesce(*kinds))
    return mention.withField("patterns", F.array_compact(F.array(*patterns)))


def _build_selective_edges(
    docs: DataFrame, contexts_df: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build the pattern-identifier edges for patterns that meet the support and selectivity thresholds."""
    edges_df = materialize(
        contexts_df.groupBy("pattern", "value").agg(F.count("*").alias("uses"))
    )
    patterns_df = materialize(
        edges_df.groupBy("pattern")
        .agg(F.count("*").alias("values"), F.sum("uses").alias("uses"))
        .filter(F.col("values") >= settings.min_support)
        .withColumn("phrase", F.btrim("pattern", F.lit("_ ")))
    )
    # Duplicate texts add no evidence, so count each identifier once against the occurrences with no identifier.
    selectivity = F.col("values") / (
        F.col("values") + F.greatest(F.col("occurrences") - F.col("uses"), F.lit(0))
    )
    selective_df = patterns_df.join(_occurrences(docs, patterns_df), "phrase").filter(
        selectivity >= settings.min_selectivity
    )
    return materialize(
        edges_df.drop("uses").join(selective_df.select("pattern", "values"), "pattern")
    )


def _occurrences(docs: DataFrame, target_phrases_df: DataFrame) -> DataFrame:
    """Count corpus occurrences of each one- or two-word target ``phrase``. Hash collisions may add other phrases.

    Phrases are prefiltered by hash bucket, so the broadcast size is bounded regardless of the number of targets.
    """
    bucket = F.pmod(F.hash("phrase"), F.lit(_PHRASE_BUCKETS)).alias("bucket")
    words_df = docs.select(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words")
    )
    words_df = words_df.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    phrases_df = words_df.select(
        F.explode(F.array("word", bigram)).alias("phrase")
    ).select("phrase", bucket)
    filtered_df = phrases_df.join(
        F.broadcast(target_phrases_df.select(bucket).distinct()), "bucket", "left_semi"
    )
    return filtered_df.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _select_most_trusted(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct("trust", "kind")).alias("best"))
        .select(*keys, "best.*")
    )
