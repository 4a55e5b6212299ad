"""Detect credentials in text: regexes find candidates and a random forest drops false positives.

Scanning runs entirely in Spark SQL. The forest is trained with Spark ML and compiled to a single
expression, so each text is scored and redacted within its row, without a shuffle.

Texts are scanned in full. Null or empty texts have no findings, and null paths are treated as
empty. Rows are scanned independently, so duplicate rows produce duplicate findings and null IDs
are preserved.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.errors import DataError
from yieldcast.session import checkpointed

PLACEHOLDER = "[REDACTED]"

# Known service-specific credential prefixes.
_ISSUER_PREFIXES = r"A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|hf_|npm_|eyJ"

# Context keywords that indicate a credential or a benign opaque value, respectively.
_SECRET_WORDS = (
    "api.?key|access.?key|auth|bearer|credential|passw|private|pwd|secret|token"
)
_BENIGN_WORDS = (
    r"build|checksum|commit|digest|etag|example|hash|\bid\b|_id|integrity|md5|order|revision"
    r"|sha-?\d|trace|uuid|version"
)

# Path patterns that suggest real or dummy credentials, respectively.
_LIVE_PATHS = r"\.env|config|credential|deploy|prod|secret|settings"
_SAMPLE_PATHS = r"docs?/|example|fixture|lock|mock|sample|test"

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    abstract access account adapter admin android api application assets auth back base bean bucket
    buffer build cache callback change check class client code com component config connection
    content context control convert count create data default demo dev docs document down dummy
    element enter env environ error event example exception factory fake file final find form from
    function get handle header here home http image index info init input insert instance item java
    json key lib list load local login main manager message model module name new node none not null
    number object page parse pass password path placeholder process project property provider proxy
    public python query read redacted release replace report request resource response result sample
    secret server service session set settings share source src static store stream string system
    table test text the this time todo token type update user usr util value version view web window
    with word write your
""".split()

_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)"
_ASSIGNMENT_PATTERN = (
    r"(?<=[=:] ?[\x22\x27]?)"
    r"(?<=(?i:key|passwd|password|pwd|secret|token)[\x22\x27]? ?[=:] ?[\x22\x27]?)"
    r"[^\s\x22\x27,;]{6,}+"
)
_OPAQUE_TOKEN_PATTERN = (
    rf"(?<![_+/-])(?=[\w+/-]{{16}})(?={_ISSUER_PREFIXES}|[\w+/-]*?(?:[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]))"
    r"[\w+/-]++(?:\.[\w-]{16,}+)*+={0,2}"
)
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNMENT_PATTERN}|{_OPAQUE_TOKEN_PATTERN})"

_CONTEXT_CHARS = 40


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(c.value, r'{pattern}') / greatest(length(c.value), 1)"


def _non_dictionary_length_sql(text: str) -> str:
    words = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return f"length(regexp_replace({text}, '(?i){words}', ''))"


# Model features, as SQL over a candidate struct ``c`` with its value, path and surrounding text.
FEATURES = {
    "length": "length(c.value)",
    "letter_digit_transitions": _match_ratio_sql(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
    "case_transitions": _match_ratio_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
    "symbol_transitions": _match_ratio_sql(r"[\pL\d](?=[^\pL\d])|[^\pL\d](?=[\pL\d])"),
    "repeat_transitions": _match_ratio_sql(r"(.)(?=\1)"),
    "dictionary_coverage": f"1 - {_non_dictionary_length_sql('c.value')} / greatest(length(c.value), 1)",
    "issuer_prefix": f"c.value RLIKE r'^(?:-----BEGIN|{_ISSUER_PREFIXES})'",
    "live_path": f"c.path RLIKE r'(?i){_LIVE_PATHS}'",
    "sample_path": f"c.path RLIKE r'(?i){_SAMPLE_PATHS}'",
    "secret_word_before": rf"c.before RLIKE r'(?i)(?:{_SECRET_WORDS})\w*\W*(?:\w+\W+)?$'",
    "benign_word_before": rf"c.before RLIKE r'(?i)(?:{_BENIGN_WORDS})\w*\W*$'",
    "benign_word_after": rf"c.after RLIKE r'(?i)^\W*(?:{_BENIGN_WORDS})\b'",
    "assigned": r"c.before RLIKE r'[=:] ?[\x22\x27]?$'",
    "before_host": "c.after LIKE '@%'",
}
_FEATURE_ARRAY = f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose SQL trees each predict 0 or 1 from an array ``f`` of ``FEATURES``."""

    trees: tuple[str, ...]

    def scores(self, candidates: str) -> str:
        """Build SQL scoring each candidate in an array by the fraction of trees that flag it."""
        votes = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote)"
        features = f"transform({candidates}, c -> {_FEATURE_ARRAY})"
        return f"transform({features}, f -> {votes} / {len(self.trees)})"


def train(
    findings: DataFrame,
    *,
    n_trees: int = 25,
    max_depth: int = 10,
    max_rows: int = 200_000,
) -> SecretForest:
    """Fit a random forest on at most ``max_rows`` distinct labelled findings, sampled by hash.

    ``findings`` needs ``value``, the ``before`` and ``after`` context, ``path`` and ``is_secret``.
    Unlabelled rows are dropped and other nulls become empty strings. Both classes must be present.
    """
    fields = [
        f"{_text_or_empty_sql(name)} AS {name}"
        for name in ("value", "before", "after", "path")
    ]
    df = findings.selectExpr(
        f"struct({', '.join(fields)}) AS c", "double(is_secret) AS label"
    )
    df = df.dropna().distinct().orderBy(F.xxhash64("c"), "c", "label").limit(max_rows)
    # Row order determines each tree's bootstrap sample, so checkpoint it before fitting.
    df = checkpointed(
        df.select("label", array_to_vector(F.expr(_FEATURE_ARRAY)).alias("f"))
    )
    if tuple(df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise DataError(
            "training needs findings that are secrets and findings that are not"
        )
    estimator = RandomForestClassifier(
        featuresCol="f", numTrees=n_trees, maxDepth=max_depth, seed=0
    )
    return SecretForest(
        tuple(_tree_to_sql(tree.toDebugString) for tree in estimator.fit(df).trees)
    )


def extract_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return candidates to label, with ``doc_id``, ``value``, ``before``, ``after``, ``path``."""
    df = docs.selectExpr("doc_id", f"{_split_candidates_sql(path_col)} AS p")
    return df.selectExpr("doc_id", f"inline({_CANDIDATES_SQL})")


def scan(
    docs: DataFrame,
    forest: SecretForest,
    *,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one scored row per candidate, without exposing its raw value.

    Columns are ``doc_id``, ``start`` (zero-based character offset), ``length``, the value's
    ``sha256``, the forest's ``score`` and ``is_secret``, which is true if ``score >= threshold``.
    """
    df = docs.selectExpr("doc_id", f"{_split_candidates_sql(path_col)} AS p")
    segment_lengths = (
        "transform(p.hits, (hit, i) -> bigint(length(p.gaps[i]) + length(hit)))"
    )
    spans = f"""zip_with(p.hits, {_prefix_sums_sql(segment_lengths)}, (hit, stop) -> named_struct(
        'start', stop - length(hit), 'length', length(hit), 'sha256', sha2(hit, 256)))"""
    scored_spans = f"""zip_with({spans}, {forest.scores(_CANDIDATES_SQL)},
        (span, score) -> named_struct('span', span, 'score', score))"""
    df = df.selectExpr("doc_id", f"{scored_spans} AS found")
    df = df.selectExpr("doc_id", "inline_outer(found)").dropna(subset="score")
    is_secret = (F.col("score") >= threshold).alias("is_secret")
    return df.select("doc_id", "span.*", "score", is_secret)


def redact_text(
    forest: SecretForest, *, path_col: str = "source", threshold: float = 0.5
) -> Column:
    """Replace each secret in ``text`` with a placeholder. Texts without secrets are unchanged."""
    redacted = f"""zip_with(p.hits, {forest.scores(_CANDIDATES_SQL)},
        (hit, score) -> IF(score >= {threshold}, '{PLACEHOLDER}', hit))"""
    joined = f"array_join(zip_with(p.gaps, {redacted}, (gap, hit) -> concat_ws('', gap, hit)), '')"
    return F.expr(
        f"{_let_sql('p', _split_candidates_sql(path_col), f'IF(size(p.hits) = 0, text, {joined})')}"
    )


def _text_or_empty_sql(column: str) -> str:
    return f"coalesce(string(`{column}`), '')"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once as ``name`` in ``body``, shadowing any column."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_sums_sql(array_sql: str) -> str:
    """Build SQL for an array's prefix sums in O(log n) passes, doubling the stride each pass."""
    passes = "sequence(0, int(log2(greatest(size(numbers), 1))))"
    scan_step = "transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, k)), 0))"
    return _let_sql(
        "numbers", array_sql, f"aggregate({passes}, numbers, (sums, k) -> {scan_step})"
    )


def _split_candidates_sql(path_col: str) -> str:
    """Build SQL for a struct of regex matches (``hits``), surrounding text (``gaps``) and path."""
    gaps = f"IF(size(hits) = 0, array(), split({_text_or_empty_sql('text')}, r'{CANDIDATE_PATTERN}'))"
    parts = f"named_struct('hits', hits, 'gaps', {gaps}, 'path', {_text_or_empty_sql(path_col)})"
    return _let_sql(
        "hits",
        f"regexp_extract_all({_text_or_empty_sql('text')}, r'{CANDIDATE_PATTERN}', 0)",
        parts,
    )


_CANDIDATES_SQL = f"""transform(p.hits, (hit, i) -> named_struct(
    'value', hit, 'before', right(p.gaps[i], {_CONTEXT_CHARS}),
    'after', left(p.gaps[i + 1], {_CONTEXT_CHARS}), 'path', p.path))"""


def _tree_to_sql(debug_string: str) -> str:
    """Convert a Spark ML tree's debug string, which lists nodes depth-first, to nested SQL IFs."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse_node() -> str:
        feature, threshold, vote = next(nodes).groups()
        return (
            f"{vote}D"
            if vote
            else f"IF(f[{feature}] <= {threshold}D, {parse_node()}, {parse_node()})"
        )

    return parse_node()
