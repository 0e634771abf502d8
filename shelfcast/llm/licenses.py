"""License detection with ordered signature rules, using only built-in functions and no shuffle.

Each text is tokenized into lowercase words. Rules are prefiltered by keyword, so only a few
patterns are evaluated. Overlapping detections are then resolved: a detection contained in another
is suppressed (e.g. "general public license" inside "lesser general public license"), and when two
adjacent detections partially overlap, the lower-priority one is suppressed.
"""

import tomllib
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.spans import (
    literal_struct_array,
    find_matches,
    cumulative_max_ends,
    let,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MENTION, NAME, NOTICE, TEXT, DENIAL = range(1, 6)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PRIORITIES = {
    "denial": DENIAL,
    "text": TEXT,
    "notice": NOTICE,
    "name": NAME,
    "mention": MENTION,
}
_RULE_SCHEMA = "rule int, label string, priority int, keywords array<string>, pattern string, pinned boolean"


class Signature(NamedTuple):
    """A rule that detects one way of stating a license.

    Attributes:
        label: License label. Empty for a rule that only suppresses others, such as a denial.
        priority: Strength of a match, from ``MENTION`` (lowest) to ``DENIAL`` (highest).
        keywords: Words used to prefilter the rule. Every match must contain at least one.
        pattern: Java regular expression over whole lowercase words joined by single spaces.
        pinned: Whether the rule's detections are exempt from overlap suppression.
    """

    label: str
    priority: int
    keywords: Sequence[str]
    pattern: str
    pinned: bool = False


def load_default_signatures() -> list[Signature]:
    """Load the rules from ``license_signatures.toml`` in descending priority order."""
    source = resources.files(__package__).joinpath("license_signatures.toml")
    config = tomllib.loads(source.read_text("utf-8"))

    def expand_placeholders(pattern: str) -> str:
        for name, phrase in config["phrases"].items():
            pattern = pattern.replace(f"<{name}>", phrase)
        return pattern

    return [
        Signature(label, priority, keywords.split(), expand_placeholders(pattern))
        for kind, priority in _PRIORITIES.items()
        for label, keywords, pattern in config["rules"][kind]
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Detect the licenses stated in each document.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``,
    ``n_words``, ``detections`` (zero-based word offsets ``start`` and exclusive ``end``, ``rule``,
    ``label``, ``priority`` and ``pinned``), the sorted distinct ``labels``, and a ``score`` from
    0.25 for a mention to 1 for actual license text. Texts with no license, including null or empty
    ones, have no labels and score 0. For detections with the same span, the highest priority is
    kept, with ties broken by rule order. Other input columns are ignored.
    """
    rules = load_default_signatures() if signatures is None else signatures
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), _UPPER, _UPPER.lower()), F.lit(WORD_PATTERN), 0
    )
    scan = let(
        words,
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(_find_detections(words, rules), _resolve_overlaps).alias("detections"),
        ),
    )
    max_priority = F.coalesce(F.array_max("scan.detections.priority"), F.lit(0))
    return docs.select("doc_id", scan.alias("scan")).select(
        "doc_id",
        "scan.*",
        F.sort_array(F.array_distinct("scan.detections.label")).alias("labels"),
        F.least(max_priority / TEXT, F.lit(1.0)).alias("score"),
    )


def _find_detections(words: Column, signatures: Sequence[Signature]) -> Column:
    """Find all matches of the rules that pass the keyword prefilter.

    Matches are sorted by start offset, then by descending length and priority.
    """
    records = [
        rule._asdict() | {"rule": rule_id, "pattern": f" (?:{rule.pattern})(?= )"}
        for rule_id, rule in enumerate(signatures)
    ]
    rules = literal_struct_array(records, _RULE_SCHEMA)
    keywords = sorted({keyword for rule in signatures for keyword in rule.keywords})

    def match_rule(rule: Column, text: Column) -> Column:
        return F.transform(
            find_matches(text, rule["pattern"], _count_spaces),
            lambda match: F.struct(
                F.array(match["start"], -match["end"], -rule["priority"]).alias(
                    "order"
                ),
                F.struct(
                    *(match[field].alias(field) for field in ("start", "end")),
                    *(
                        rule[name].alias(name)
                        for name in ("rule", "label", "priority", "pinned")
                    ),
                ).alias("detection"),
            ),
        )

    def apply_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules, lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords)
        )
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        matches = let(
            padded_text,
            lambda text: F.transform(
                candidate_rules, lambda rule: match_rule(rule, text)
            ),
        )
        sorted_detections = F.sort_array(F.flatten(matches))["detection"]
        return F.when(F.size(matched_keywords) > 0, sorted_detections).otherwise(
            F.array()
        )

    return let(
        F.array_intersect(words, F.split(F.lit(" ".join(keywords)), " ")), apply_rules
    )


def _count_spaces(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))


def _resolve_overlaps(found: Column) -> Column:
    """Keep pinned detections and labeled detections that no other detection suppresses."""
    outermost = let(
        cumulative_max_ends(found),
        lambda ends: F.filter(
            found, lambda span, i: (i == 0) | (span["end"] > F.get(ends, i - 1))
        ),
    )

    def drop_suppressed(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return ~_suppresses(F.get(spans, i - 1), span) & ~_suppresses(
                F.get(spans, i + 1), span
            )

        return F.filter(spans, should_keep)

    unsuppressed = F.filter(
        let(outermost, drop_suppressed),
        lambda span: ~span["pinned"] & (span["label"] != ""),
    )
    return F.sort_array(
        F.concat(unsuppressed, F.filter(found, lambda span: span["pinned"]))
    )


def _suppresses(other: Column, span: Column) -> Column:
    overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
    return F.coalesce(overlaps & (other["priority"] > span["priority"]), F.lit(False))
