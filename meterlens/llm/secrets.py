"""Incremental secret scanning that scans each distinct text once per rule.

Texts are content-addressed as *blobs*, keyed by SHA-256. The ledger is an append-only Parquet table
that records which rule versions each blob was scanned with and the resulting findings. It stores
offsets only, never the secrets. Each row is self-contained, so an interrupted run leaves the ledger
valid. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.columns import (
    covered_positions,
    join_results,
    let,
    index_range,
    row_key,
    spans_of,
    text_or_empty,
)
from meterlens.llm.staging import materialize
from meterlens.operators.joins import salted_join
from meterlens.sources.filesystem import Location

_FINDINGS_SCHEMA = "ARRAY<STRUCT<rule: STRING, start: INT, end: INT>>"
_LEDGER_SCHEMA = (
    f"STRUCT<blob: BINARY, rules: ARRAY<STRING>, findings: {_FINDINGS_SCHEMA}>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret, using a Java regex's leftmost non-overlapping matches.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The
    reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever the rule changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}".encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:16]}"


# Assignments to secret-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented formats: PEM private keys, prefixed service tokens, JSON web tokens, and
# passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule(
        "service_token", "gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return the findings for every document version.

    In ``docs``, ``doc_id`` is a path or id that may repeat for each historical ``text``. Only
    (blob, rule version) pairs missing from the ledger are scanned. All input rows are returned,
    including duplicates and null ids, with every column except ``text``. Adds ``blob`` and
    ``findings``, an array of ``(kind, start, end)`` with 0-based, end-exclusive code point offsets,
    sorted by start and then by rule order. Null text is treated as empty. The ledger does not
    support concurrent writers.

    Long texts are never truncated. Empty input returns no rows and appends nothing to the ledger.
    Existing ``blob`` or ``findings`` columns are overwritten.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and no two of one kind")
    spark = docs.sparkSession
    rule_versions = F.lit([rule.version for rule in rules])
    hashed = docs.drop("findings").withColumn(
        "blob", F.unhex(F.sha2(text_or_empty(), 256))
    )
    metadata = materialize(hashed.drop("text"), "paths")
    blobs = metadata.groupBy("blob").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
    )

    applied_rules = F.flatten(F.collect_set("rules")).alias("rules")
    scanned = read_ledger(spark, ledger_path).groupBy("blob").agg(applied_rules)
    pending = blobs.join(scanned, "blob", "left").select(
        F.struct("doc_id", "blob").alias("holder"),
        F.array_except(rule_versions, F.coalesce("rules", F.array())).alias("rules"),
    )
    pending = materialize(pending.filter(F.size("rules") > 0), "unseen")
    if not pending.isEmpty():
        texts = hashed.select(F.struct("doc_id", "blob").alias("holder"), "text")
        _scan_blobs(texts.join(pending, "holder"), rules).write.mode("append").parquet(
            ledger_path
        )

    kinds = F.lit([rule.kind for rule in rules])
    current_findings = (
        read_ledger(spark, ledger_path)
        .select("blob", F.inline("findings"))
        .withColumn(
            "place", F.array_position(rule_versions, F.col("rule")).cast("int") - 1
        )
        .filter("place >= 0")
        .groupBy("blob")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "place", "end"))).alias(
                "findings"
            )
        )
    )

    def resolve_kind(finding: Column) -> Column:
        span = (finding[field].alias(field) for field in ("start", "end"))
        return F.struct(kinds[finding.place].alias("kind"), *span)

    joined = salted_join(metadata, current_findings, ["blob"], blobs, "left")
    return joined.withColumn(
        "findings", F.coalesce(F.transform("findings", resolve_kind), F.array())
    )


def redact_secrets(
    docs: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace every character in the spans reported by :func:`find_secrets` with ``*``.

    Text lengths are preserved, null texts stay null, and all other columns are unchanged.
    """
    findings = find_secrets(
        docs.select("doc_id", row_key().alias("row"), "text"), ledger_path, rules
    )
    findings = (
        findings.filter(F.size("findings") > 0).select("row", "findings").distinct()
    )
    joined, findings_col = join_results(docs, findings, are_rare=True)
    text = F.col("text")
    masked = F.when(F.isnull(findings_col), text).otherwise(
        _mask_findings(text, F.col(findings_col))
    )
    return joined.withColumn("text", masked).drop(findings_col)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one ``(blob, rules, findings)`` row per blob scan, or no rows if there is no ledger."""
    empty_df = spark.range(0).select(
        F.inline(F.array().cast(f"ARRAY<{_LEDGER_SCHEMA}>"))
    )
    if not Location(spark, ledger_path).exists():
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(ledger_path)


def _mask_findings(text: Column, findings: Column) -> Column:
    """Mask findings using a character array, since each ``substring`` would rescan from the start."""

    def apply_mask(chars: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, end), lambda i: chars[i]), ""
            )

        def mask_segment(span: Column, span_idx: Column) -> Column:
            prefix = slice_text(
                F.coalesce(F.get(spans, span_idx - 1).end, F.lit(0)), span.start
            )
            return F.concat(prefix, F.repeat(F.lit("*"), span.end - span.start))

        suffix = slice_text(F.element_at(spans, -1).end, F.size(chars))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    merged_spans = let(covered_positions(findings), spans_of)
    return let(
        F.split(text, ""), lambda chars: let(merged_spans, partial(apply_mask, chars))
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rule versions and return the new ledger rows.

    Spark returns the text of regex matches but not their offsets, so offsets are computed as a
    running sum of the match lengths and the gaps before them.
    """
    matches = F.flatten(F.array_compact(F.array(*map(_match_rule, rules))))
    matched = blobs.select("holder.blob", "rules", matches.alias("matches"))
    exploded = (
        matched.dropDuplicates(["blob"])
        .select("blob", "rules", F.posexplode_outer("matches").alias("place", "match"))
        .select("blob", "rules", "place", "match.*")
    )
    window_spec = Window.partitionBy("blob", "rule").orderBy("place")
    with_offsets = exploded.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window_spec).cast("int")
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


def _match_rule(rule: SecretRule) -> Column:
    text = text_or_empty()
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part.gap).alias("gap"),
            F.length(part.whole).alias("length"),
            (F.length(part.value) >= rule.min_length).alias("counts"),
        )

    is_pending = F.array_contains("rules", rule.version)
    return F.when(
        is_pending & text.rlike(rule.pattern), F.transform(parts, to_match_struct)
    )
