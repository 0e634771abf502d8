"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Some parts are
unambiguous. Others, such as a short password or a random-looking token, are too common to report
alone. Each secret is therefore interval-joined to its partners: all identifiers and endpoints within
a maximum distance and in the same scope (a paragraph or config section). If the combined evidence of
the secret and its strongest partner per role is sufficient, it is reported with all its partners.

The join merges each document's parts in position order. It does not enumerate pairs or shuffle,
regardless of the number of parts in a scope or of duplicate documents.
"""

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.spans import (
    literal_struct_array,
    find_matches,
    let,
    replace_spans,
    prefix_scan,
)

ROLES = SECRET, IDENTIFIER, ENDPOINT = "secret", "identifier", "endpoint"
# Evidence weights for a part matched by format only, by key name, or unambiguously.
SHAPE, NAMED, CERTAIN = 1, 2, 4


class CredentialPart(NamedTuple):
    """A detection rule for one kind of credential part.

    Attributes:
        kind: the label given to matching spans.
        role: ``IDENTIFIER``, ``SECRET`` or ``ENDPOINT``.
        evidence: its weight. Linked parts are reported if their total reaches ``CERTAIN``.
        pattern: a Java regular expression; matches are leftmost and non-overlapping.
        alone: whether it is reported without a partner.
        markers: prefilter substrings. Every match contains one; texts with none are skipped.
        check: a validation regex; matches that do not contain it are dropped.
    """

    kind: str
    role: str
    evidence: int
    pattern: str
    alone: bool = False
    markers: Sequence[str] = ("",)
    check: str = ""


_PART_SCHEMA = (
    "order int, kind string, role string, evidence int, pattern string, alone boolean, "
    "markers array<string>, check string"
)

_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"
_VALUE_CHARACTER = r"""[^\s"',;]"""

CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        SECRET,
        CERTAIN,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_KEY_CHARACTER}+",
        alone=True,
        markers=_ASSIGNMENT_OPERATORS,
        check=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_KEY_CHARACTER}{{12}}",
    ),
    CredentialPart(
        "access", IDENTIFIER, CERTAIN, "AKIA[A-Z0-9]{14,}", alone=True, markers=["AKIA"]
    ),
    CredentialPart("hex", SECRET, SHAPE, "[0-9a-f]{16,}", alone=True),
    CredentialPart(
        "service_token",
        SECRET,
        CERTAIN,
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_|AIza)[\w-]{20,}",
        alone=True,
        markers=["_", "glpat-", "xox", "AIza"],
    ),
    CredentialPart(
        "web_token",
        SECRET,
        CERTAIN,
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        alone=True,
        markers=["eyJ"],
    ),
    CredentialPart(
        "private_key",
        SECRET,
        CERTAIN,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+"
        r"(?:-----END [A-Z ]{1,31}-----)?",
        alone=True,
        markers=["PRIVATE KEY"],
    ),
    CredentialPart(
        "url_login",
        SECRET,
        CERTAIN,
        r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)",
        alone=True,
        markers=["://"],
    ),
    CredentialPart(
        "weak_password",
        SECRET,
        NAMED,
        f"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}"
        f"(?!{_KEY_CHARACTER}{{12,}}+(?!{_VALUE_CHARACTER})){_VALUE_CHARACTER}{{4,}}",
        markers=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPart(
        "random_word",
        SECRET,
        SHAPE,
        r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}",
        check="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    CredentialPart(
        "account",
        IDENTIFIER,
        NAMED,
        "(?i)(?<![a-z])(?:user|login|account|client|app|access_?key)(?:_?(?:name|s?id))?"
        f"{_ASSIGNMENT_PATTERN}{_VALUE_CHARACTER}{{2,}}",
        markers=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPart(
        "session_key",
        IDENTIFIER,
        NAMED + SHAPE,
        r"\bASIA[A-Z0-9]{16}\b",
        markers=["ASIA"],
    ),
    CredentialPart(
        "uuid",
        IDENTIFIER,
        NAMED,
        r"\b[0-9a-f]{8}(?:-[0-9a-f]{4}){4}[0-9a-f]{8}\b",
        markers=["-"],
    ),
    CredentialPart(
        "host",
        ENDPOINT,
        NAMED,
        f"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_CHARACTER}{{3,}}",
        markers=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPart(
        "url",
        ENDPOINT,
        SHAPE,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
        markers=["://"],
    ),
)

# A blank line or a "[section]" line begins a new scope.
_SCOPE_BREAK = CredentialPart(
    "break", "break", 0, r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\]\r?(?=\n))"
)


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_gap: int = 300,
) -> DataFrame:
    """Find the secrets in each document.

    Returns one row per input row, including duplicates and rows with a null ID. The columns are
    ``doc_id``, ``spans`` (``kind``, zero-based ``start`` and exclusive ``end``, in code points) and
    ``credentials`` (the spans of each linked ``secret``, ``identifier`` and ``endpoint``). Spans
    are sorted by start, then by order in ``parts``. Both arrays are empty for null or empty text.
    Partners are at most ``max_gap`` code points apart. ``spans`` includes every partner of a linked
    secret, while its credential holds the strongest per role, with ties broken by distance and then
    in favor of the preceding part. Other input columns are ignored.
    """
    return (
        _with_findings(docs, parts, max_gap)
        .select("doc_id", "text.found")
        .select("doc_id", "found.*")
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "<redacted>",
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    max_gap: int = 300,
) -> DataFrame:
    """Replace the spans found by ``scan_secrets`` with ``replacement``, merging overlapping spans.

    Keeps all rows, and leaves other columns and null texts unchanged.
    """

    def redact(text: Column) -> Column:
        return replace_spans(text["value"], text["found"]["spans"], replacement)

    return _with_findings(docs, parts, max_gap).withColumn(
        "text", let(F.col("text"), redact)
    )


def _with_findings(
    docs: DataFrame, parts: Sequence[CredentialPart], max_gap: int
) -> DataFrame:
    """Replace ``text`` with a struct of the original text (``value``) and findings (``found``)."""

    def attach_findings(text: Column) -> Column:
        return text.withField("found", _build_findings(text["found"], max_gap))

    # Use one projection per step: a single expression would nest too deeply for Spark's analyzer.
    candidates = let(_find_candidates(text_or_empty(), parts), _assign_scopes)
    scanned = F.struct(
        F.col("text").cast("string").alias("value"), candidates.alias("found")
    )
    return docs.withColumn("text", scanned).withColumn(
        "text", let(F.col("text"), attach_findings)
    )


def _build_findings(candidates: Column, max_gap: int) -> Column:
    def build_report(candidates: Column, links: Column) -> Column:
        secrets = F.transform(links, lambda link: link[SECRET])
        annotated = F.zip_with(
            candidates,
            _interval_join(candidates, secrets, max_gap),
            lambda part, secret: part.withField(
                "partner", part["role"].isin(IDENTIFIER, ENDPOINT) & secret.isNotNull()
            ),
        )
        reported = F.filter(
            annotated,
            lambda part, i: part["alone"] | part["partner"] | links[i].isNotNull(),
        )
        credentials = F.filter(links, lambda link: link.isNotNull())
        return F.struct(
            F.transform(reported, _to_span).alias("spans"),
            F.transform(
                credentials,
                lambda link: F.struct(
                    *(_to_span(link[role]).alias(role) for role in ROLES)
                ),
            ).alias("credentials"),
        )

    return let(
        candidates,
        lambda matches: let(
            _link_credentials(matches, max_gap),
            lambda links: build_report(matches, links),
        ),
    )


def _find_candidates(text: Column, parts: Sequence[CredentialPart]) -> Column:
    """Find parts in position order, skipping supporting parts if no secret or standalone part matches."""
    primary, supporting = [], []
    for order, part in enumerate([*parts, _SCOPE_BREAK]):
        group = primary if part.alone or part.role == SECRET else supporting
        group.append(part._asdict() | {"order": order})
    return let(
        _find_part_matches(text, primary),
        lambda matches: F.when(
            F.size(matches) > 0,
            F.sort_array(F.concat(matches, _find_part_matches(text, supporting))),
        ).otherwise(matches),
    )


def _find_part_matches(text: Column, parts: Sequence[dict]) -> Column:
    def has_marker(part: Column) -> Column:
        return F.exists(part["markers"], lambda marker: text.contains(marker))

    def match_part(part: Column) -> Column:
        matches = find_matches(text, part["pattern"])
        return F.transform(
            F.filter(matches, lambda match: F.rlike(match["value"], part["check"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                part["order"].alias("order"),
                match["end"].alias("end"),
                *(
                    part[name].alias(name)
                    for name in ("kind", "role", "evidence", "alone")
                ),
            ),
        )

    prefiltered_parts = F.filter(literal_struct_array(parts, _PART_SCHEMA), has_marker)
    return F.flatten(F.transform(prefiltered_parts, match_part))


def _assign_scopes(candidates: Column) -> Column:
    breaks = F.transform(
        candidates, lambda part: (part["role"] == _SCOPE_BREAK.role).cast("int")
    )
    return F.zip_with(
        candidates,
        prefix_scan(breaks, operator.add),
        lambda part, n: part.withField("scope", n),
    )


def _link_credentials(candidates: Column, max_gap: int) -> Column:
    """Return each candidate's credential, or null unless it is a secret with enough partner evidence."""
    partners = F.zip_with(
        _find_strongest_partners(candidates, IDENTIFIER, max_gap),
        _find_strongest_partners(candidates, ENDPOINT, max_gap),
        lambda identifier, endpoint: F.struct(
            identifier.alias(IDENTIFIER), endpoint.alias(ENDPOINT)
        ),
    )

    def is_credential(link: Column) -> Column:
        partner_evidence = sum(
            F.zeroifnull(link[role]["evidence"]) for role in (IDENTIFIER, ENDPOINT)
        )
        meets_threshold = link[SECRET]["evidence"] + partner_evidence >= CERTAIN
        return (
            (link[SECRET]["role"] == SECRET) & (partner_evidence > 0) & meets_threshold
        )

    links = F.zip_with(
        candidates, partners, lambda part, pair: pair.withField(SECRET, part)
    )
    return F.transform(links, lambda link: F.when(is_credential(link), link))


def _find_strongest_partners(candidates: Column, role: str, max_gap: int) -> Column:
    """Return each candidate's highest-evidence partner with ``role`` (nearest on ties), or null.

    Each evidence level is joined separately so that a closer weak part cannot mask a strong one.
    """

    def merge_level(acc: Column, level: Column) -> Column:
        targets = F.transform(
            candidates,
            lambda part: F.when(
                (part["role"] == role) & (part["evidence"] == level), part
            ),
        )
        joined = _interval_join(candidates, targets, max_gap)
        return F.zip_with(
            joined, acc, lambda stronger, weaker: F.coalesce(stronger, weaker)
        )

    levels = F.array_distinct(
        F.filter(candidates, lambda part: part["role"] == role)["evidence"]
    )
    null_partners = F.transform(candidates, lambda part: F.when(F.lit(False), part))
    return F.aggregate(F.sort_array(levels), null_partners, merge_level)


def _interval_join(candidates: Column, targets: Column, max_gap: int) -> Column:
    """Return each candidate's nearest target in the same scope and within ``max_gap``, or null.

    ``targets`` is the ``candidates`` array with ineligible entries set to null.
    """

    # Parts may be nested, so the last one to start is not necessarily the last one to end.
    def pick_latest_end(earlier: Column, later: Column) -> Column:
        supersedes = (later["scope"] > earlier["scope"]) | (
            later["end"] > earlier["end"]
        )
        return F.when(earlier.isNull() | supersedes, later).otherwise(earlier)

    def pick_earliest_start(later: Column, earlier: Column) -> Column:
        return F.coalesce(earlier, later)

    def pick_nearest(part: Column, pair: Column) -> Column:
        def gap(other: Column) -> Column:
            return F.greatest(
                other["start"] - part["end"], part["start"] - other["end"], F.lit(0)
            )

        in_range = F.filter(
            pair,
            lambda other: (other["scope"] == part["scope"]) & (gap(other) <= max_gap),
        )
        by_gap = F.transform(
            in_range, lambda other: F.struct(gap(other), other.alias("part"))
        )
        return F.array_min(by_gap)["part"]

    neighbours = F.zip_with(
        prefix_scan(targets, pick_latest_end),
        F.reverse(prefix_scan(F.reverse(targets), pick_earliest_start)),
        lambda before, after: F.array(before, after),
    )
    return F.zip_with(candidates, neighbours, pick_nearest)


def _to_span(part: Column) -> Column:
    fields = (part[name].alias(name) for name in ("kind", "start", "end"))
    return F.when(part.isNotNull(), F.struct(*fields))
