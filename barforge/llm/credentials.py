"""Secret scanning that links related parts of a credential, using only built-in Spark functions.

Strong matches are always reported. Weak matches, such as a random-looking token, a short password or a
hostname, are too common to report on their own. They are reported only if an interval join finds a confirming
match nearby in the same scope: a block of one text delimited by blank lines. Characters inside matches do not count
towards the distance, so a long session token does not separate the key before it from the identifier after it.
"""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.spans import (
    REDACTED,
    Detector,
    add_spans,
    detect_spans,
    evaluate_once,
    redact,
    prefix_scan,
    span,
    count_uncovered_before,
)
from barforge.runtime import materialize

MAX_DISTANCE_CHARS = 300

_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        _ASSIGNMENT_OPERATORS,
        lambda value: value.rlike(rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}+.{{6}}"),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}+", ["AKIA"]),
    Detector("hex", "[0-9a-f]{24,}+"),
)
_LOGIN_DETECTOR = Detector(
    "linked_login",
    rf"(?i)(?<![a-z])(?:user(?:_?name)?|uid|login|(?:user|client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@+/=-]++",
    _ASSIGNMENT_OPERATORS,
)
_SESSION_KEY_DETECTOR = Detector("linked_access", r"\bASIA[A-Z0-9]{16}\b", ["ASIA"])
_PASSWORD_DETECTOR = Detector(
    "linked_password",
    rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"',;]++|://[^\s:@/]*+:[^\s@/]++@""",
    _ASSIGNMENT_OPERATORS,
)
_TOKEN_DETECTOR = Detector(
    "linked_token",
    rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{20}})"
    + "".join(
        rf"(?={_TOKEN_CHARACTER}*{char_class})"
        for char_class in ("[0-9+/]", "[A-Z]", "[a-z]")
    )
    + rf"{_TOKEN_CHARACTER}++={{0,2}}",
)
_ENDPOINT_DETECTOR = Detector(
    "linked_endpoint",
    r"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{1,20}://[^\s"'<>;,]++"""
    rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]++)",
    _ASSIGNMENT_OPERATORS,
)
_WEAK_DETECTORS = (
    _LOGIN_DETECTOR,
    _SESSION_KEY_DETECTOR,
    _PASSWORD_DETECTOR,
    _TOKEN_DETECTOR,
    _ENDPOINT_DETECTOR,
)
# The kinds that confirm each weak kind. Tokens and endpoints do not confirm each other, as ordinary URLs match both.
_CONFIRMING_KINDS = {
    "linked_login": ("assign", "hex", "linked_password", "linked_token"),
    "linked_access": ("assign", "hex", "linked_token"),
    "linked_password": ("access", "linked_login", "linked_endpoint"),
    "linked_token": ("access", "linked_access", "linked_login"),
    "linked_endpoint": ("assign", "access", "linked_password"),
}
_SCOPE_END_DETECTOR = Detector("scope_end", r"\n[ \t\r]*+\n", ["\n"])


def find_secrets(docs: DataFrame, reach: int = MAX_DISTANCE_CHARS) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``spans``: all strong matches, plus weak ones confirmed within ``reach``.

    Confirmed weak spans have kinds prefixed with ``linked_`` and are dropped if contained in another span. Null and
    empty texts have no spans. Duplicate rows and rows with null ids each produce their own output row.
    """
    return _with_spans(docs, F.col("doc_id"), reach).withColumnRenamed(
        "carried", "doc_id"
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_DISTANCE_CHARS, placeholder: str = REDACTED
) -> DataFrame:
    """Replace every ``find_secrets`` span with ``placeholder``. Rows with no candidate are returned without a shuffle."""
    has_candidate = F.coalesce(_may_contain_secret(F.col("text")), F.lit(False))
    candidates_df = _with_spans(docs.filter(has_candidate), F.struct("*"), reach)
    redacted_row = F.col("carried").withField(
        "text", redact(F.col("carried.text"), F.col("spans"), placeholder)
    )
    return docs.filter(~has_candidate).unionByName(
        candidates_df.select(F.inline(F.array(redacted_row)))
    )


def _may_contain_secret(text: Column) -> Column:
    """Prefilter on the detectors of which at least one must match for any secret to be reported."""
    return reduce(
        or_,
        [
            detector.may_match(text)
            for detector in (
                *STRONG_DETECTORS,
                _LOGIN_DETECTOR,
                _SESSION_KEY_DETECTOR,
                _PASSWORD_DETECTOR,
            )
        ],
    )


def _with_spans(docs: DataFrame, passthrough_col: Column, reach: int) -> DataFrame:
    text = F.col("text")
    found = detect_spans(
        text, (*STRONG_DETECTORS, *_WEAK_DETECTORS, _SCOPE_END_DETECTOR)
    )
    parts = F.when(
        _may_contain_secret(text),
        evaluate_once(evaluate_once(found, _with_scope_ids), _with_gap_offsets),
    ).otherwise(F.array())
    row_id = F.monotonically_increasing_id()
    scanned_df = materialize(
        docs.select(
            row_id.alias("row"), passthrough_col.alias("carried"), parts.alias("parts")
        )
    )

    confirmed_df = _confirm_weak_matches(
        scanned_df.select("row", F.inline("parts")), reach
    )
    linked_df = confirmed_df.groupBy("row").agg(
        F.collect_set(span(*map(F.col, ("start", "end", "kind")))).alias("linked")
    )
    strong_spans = F.filter(
        "parts",
        lambda match: match["kind"].isin(
            [detector.kind for detector in STRONG_DETECTORS]
        ),
    )
    strong_spans = F.transform(
        strong_spans, lambda match: match.dropFields("scope", "place")
    )
    return scanned_df.join(linked_df, "row", "left").select(
        "carried", add_spans(strong_spans, F.col("linked")).alias("spans")
    )


def _with_scope_ids(found: Column) -> Column:
    """Add ``scope``, the number of preceding scope delimiters, to each sorted match and drop the delimiters."""
    scope_ids = prefix_scan(
        F.transform(
            found, lambda match: (match["kind"] == _SCOPE_END_DETECTOR.kind).cast("int")
        ),
        add,
    )
    scoped_matches = F.zip_with(
        found, scope_ids, lambda match, scope_id: match.withField("scope", scope_id)
    )
    return F.filter(
        scoped_matches, lambda match: match["kind"] != _SCOPE_END_DETECTOR.kind
    )


def _with_gap_offsets(parts: Column) -> Column:
    """Add ``place``, the number of preceding characters not covered by any match, to each sorted match."""
    return F.zip_with(
        parts,
        count_uncovered_before(parts),
        lambda match, offset: match.withField("place", offset),
    )


def _confirm_weak_matches(parts: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches with a confirming match within ``reach``, searching the same and adjacent offset bins.

    A bin can hold any number of matches, but only the first and last of each kind need to be joined:
    if any match is in range, so is one of those two.
    """
    bin_id = F.floor(F.col("place") / (reach + 1))
    position = F.struct("place", "end")
    neighbour_bins = F.explode(F.sequence(bin_id - 1, bin_id + 1))
    weak_df = (
        parts.filter(F.col("kind").isin(list(_CONFIRMING_KINDS)))
        .withColumn("stretch", neighbour_bins)
        .alias("weak")
    )
    confirming_df = (
        parts.groupBy("row", "scope", bin_id.alias("stretch"), "kind")
        .agg(F.array(F.min(position), F.max(position)).alias("outermost"))
        .select("row", "scope", "stretch", "kind", F.inline("outermost"))
        .alias("other")
    )
    kind_conditions = [
        (F.col("weak.kind") == kind) & F.col("other.kind").isin(*kinds)
        for kind, kinds in _CONFIRMING_KINDS.items()
    ]
    join_conditions = [
        *[
            F.col(f"weak.{key}") == F.col(f"other.{key}")
            for key in ("row", "scope", "stretch")
        ],
        F.abs(F.col("weak.place") - F.col("other.place")) <= reach,
        # Matches with the same end offset are one value detected twice, such as a client id that looks like a token.
        F.col("weak.end") != F.col("other.end"),
        reduce(or_, kind_conditions),
    ]
    return weak_df.join(confirming_df, join_conditions, "left_semi")
