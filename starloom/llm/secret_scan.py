"""Detect credentials in text, including multi-part credentials whose parts look harmless alone.

Strong (high-confidence) parts are always reported. A weak part, such as a username, a URL or a
random-looking string, is reported only if a complementary part is nearby in the same scope: a
secret near an identifier or endpoint, or vice versa. A scope ends at a blank line or a
``[section]`` header. Only built-in Spark functions are used, and the text is never shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from starloom.functions.sql import exprs, extend, project
from starloom.llm.corpus import KEY, TEXT, select_with_key
from starloom.operators.joins import lookup
from starloom.sources.scratch import checkpoint, working_tables


class CredentialPart(NamedTuple):
    """Detection rule for one type of credential part.

    Attributes:
        kind: Label used in the output.
        pattern: Regex with a single capture group, which holds the value and ends the match.
        is_secret: Whether the part grants access, as opposed to identifying an account or endpoint.
        is_strong: Whether the part is reported without a complementary part nearby.
        least_length: Minimum value length. Shorter matches are dropped and not rescanned.
        spans_match: Whether the reported span covers the full match instead of just the value.
    """

    kind: str
    pattern: str
    is_secret: bool
    is_strong: bool
    least_length: int = 1
    spans_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"

# Credential detection rules. Spans with the same start offset are reported in this order.
CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_secret=True,
        is_strong=True,
        least_length=6,
        spans_match=True,
    ),
    CredentialPart("access", "(AKIA[A-Z0-9]{16,})", is_secret=False, is_strong=True),
    CredentialPart("hex", "([0-9a-f]{24,})", is_secret=True, is_strong=True),
    CredentialPart(
        "account",
        rf"(?i:user(?:_?(?:name|id))?|login|(?:client|key|account)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9@_.-]+)",
        is_secret=False,
        is_strong=False,
    ),
    CredentialPart(
        "endpoint",
        r"""\b([a-z][a-z0-9+]{1,15}+://[^\s"'<>]+|\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b)""",
        is_secret=False,
        is_strong=False,
    ),
    CredentialPart(
        "passphrase",
        rf"""(?<![A-Za-z])(?i:pass|passphrase|pwd|pin|key|auth){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        is_secret=True,
        is_strong=False,
    ),
    CredentialPart(
        "url_password",
        r"://[^\s/:@]++:([^\s/@]++)(?=@)",
        is_secret=True,
        is_strong=False,
    ),
    CredentialPart(
        "random",
        rf"(?<!{_BASE64})(?={_BASE64}{{24}})(?={_BASE64}*?\d)(?={_BASE64}*?[a-z])"
        rf"(?={_BASE64}*?[A-Z])({_BASE64}++={{0,2}})",
        is_secret=True,
        is_strong=False,
    ),
)
STRONG_KINDS = tuple(part.kind for part in CREDENTIAL_PARTS if part.is_strong)

_SCOPE_END = r"(\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\][\x20\t\r]*+\n))"


def scan_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start.

    Offsets are in code points, with an exclusive end. Null or empty text has no spans. Rows with
    null or duplicate ids get the spans of their own text, and parts are never paired across rows.

    Args:
        reach: Maximum distance, in characters, between two parts of the same credential.
    """
    patterns = [*(part.pattern for part in CREDENTIAL_PARTS), _SCOPE_END]
    texts = select_with_key(docs, doc_id="doc_id", text=TEXT)
    matches = concat(
        *(
            _extract_matches(kind_no, pattern)
            for kind_no, pattern in enumerate(patterns)
        )
    )
    with working_tables(docs.sparkSession, "secret-scan") as save:
        scanned = save(texts.select(*KEY, "doc_id", matches.alias("matches")))
        parts = save(_locate_parts(scanned))
        findings = parts.filter("is_strong").unionByName(
            _find_paired_weak_parts(parts, reach)
        )
        sorted_spans_sql = "sort_array(collect_list(struct(start, kind_no, end, kind)))"
        spans = findings.groupBy(*KEY).agg(
            *exprs(
                spans=f"transform({sorted_spans_sql}, s -> struct(s.kind, s.start, s.end))"
            )
        )
        with_spans = lookup(
            scanned.drop("matches"), spans, KEY, ["spans"], otherwise="array()"
        )
        return checkpoint(with_spans.select("doc_id", "spans"))


def _extract_matches(kind_no: int, pattern: str) -> Column:
    """Return each match's ``gap`` from the previous match, full ``width`` and value ``length``.

    Spark has no function that returns all match offsets, so they are derived from these lengths.
    """
    gaps = split("text", pattern, -1)
    full_matches, values = (
        regexp_extract_all("text", lit(pattern), group) for group in (0, 1)
    )
    fields = {"gap": gaps, "width": full_matches, "length": values}
    lengths = transform(
        arrays_zip(*(column.alias(name) for name, column in fields.items())),
        lambda match: struct(
            lit(kind_no).alias("kind_no"),
            *(length(match[name]).alias(name) for name in fields),
        ),
    )
    matches = F.filter(lengths, lambda match: match["length"].isNotNull())
    return when(col("text").rlike(pattern), matches).otherwise(array())


def _locate_parts(scanned: DataFrame) -> DataFrame:
    """Return one row per part with its offsets and scope. Windows are partitioned by document."""
    deduplicated = (
        scanned.filter("size(matches) > 0").select(*KEY, "matches").dropDuplicates(KEY)
    )
    matches = project(deduplicated, *KEY, "posexplode(matches) AS (match_no, match)")
    doc_key = ", ".join(KEY)
    with_offsets = extend(
        matches.select(*KEY, "match_no", "match.*"),
        end=f"sum(gap + width) OVER (PARTITION BY {doc_key}, kind_no ORDER BY match_no)",
    )
    with_scope = extend(
        with_offsets,
        scope=f"count_if(kind_no = {len(CREDENTIAL_PARTS)}) OVER (PARTITION BY {doc_key} ORDER BY end)",
    )
    rule_columns = {
        field: get(lit([getattr(part, field) for part in CREDENTIAL_PARTS]), "kind_no")
        for field in ("kind", "is_secret", "is_strong", "least_length", "spans_match")
    }
    parts = with_scope.withColumns(rule_columns).filter("length >= least_length")
    parts = extend(parts, start="end - IF(spans_match, width, length)")
    return parts.select(
        *KEY, "scope", "kind_no", "kind", "is_secret", "is_strong", "start", "end"
    )


def _find_paired_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts within ``reach`` characters of a complementary part.

    The range join runs as an equi-join on binned offsets, so each part is compared only with
    nearby parts, regardless of how many its scope contains.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = f"(start - {margin}) DIV {reach + 1}"
        last_bin = f"(end + {margin}) DIV {reach + 1}"
        return extend(df, stretch=f"explode(sequence({first_bin}, {last_bin}))")

    weak_parts = explode_bins(parts.filter("NOT is_strong"), reach).alias("weak")
    key_conditions = [
        f"weak.{name} = other.{name}" for name in (*KEY, "scope", "stretch")
    ]
    pair_conditions = [
        "weak.is_secret <> other.is_secret",
        f"other.start <= weak.end + {reach}",
        f"weak.start <= other.end + {reach}",
    ]
    join_condition = expr(" AND ".join(key_conditions + pair_conditions))
    paired = weak_parts.join(
        explode_bins(parts, 0).alias("other"), join_condition, "left_semi"
    )
    return paired.drop("stretch").distinct()
